"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is compared from its last label on: ``m.example.net`` becomes
``net.example.m.``, so that a host and all its subdomains are one interval of
keys. URLs and rules are dealt to ranges of keys, a rule to every range that
its interval touches. A sweep over each sorted range keeps a stack of the
nested hosts whose rules are active at the current key, and the longest rule
whose path fits decides.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows

#: URLs whose keys are drawn, on average, to find ranges that hold about as many URLs each.
SAMPLE_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = "host string, path string, verdict string"


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass
class HostRules:
    """The rules of one host: verdicts by path, and the lengths that these paths have."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        if len(path) not in self.lengths:
            insort(self.lengths, len(path))

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in reversed(self.lengths) if n <= len(path) and path[:n] in self.verdicts), None)


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` from the last to the first, each followed by a dot; empty for no host."""
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.when(host == "", "").otherwise(F.concat(labels, F.lit(".")))


def judge_urls(urls: DataFrame, rules: DataFrame | Sequence[Rule], default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has the columns of ``Rule``, and any number of rows. ``rule`` is
    the host (in lower case) and path of the longest rule that fits, by
    characters; at equal length the one with the longer host. If a host and
    path are listed more than once, the verdict that sorts last counts, so
    ``block`` beats ``allow``. Rules without a host fit nothing, and a null
    path is empty. Without a fitting rule, ``rule`` is null and ``verdict`` is
    ``default``. A null ``url``, or one without ``://``, has an empty host that
    no rule fits. Every row comes back once. Of the rules, a task holds those
    of one host and its parent domains at a time.
    """
    spark = urls.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), RULES)
    known = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(known.select(host_key(F.col("host"))), ranges)
    first, last = _position(bounds, "left"), _position(bounds, "right")

    # A key that fills several ranges, such as that of one busy host, is spread over them by row.
    spread = F.xxhash64(*(name for name, kind in known.dtypes if "map<" not in kind and "variant" not in kind))
    pages = known.select(host_key(F.col("host")).alias("key"), F.struct("*").alias("page"), spread.alias("spread"))
    pages = pages.withColumns({"first": first("key"), "last": last("key")}).select(
        (F.col("first") + F.pmod("spread", F.col("last") - F.col("first") + 1)).cast("int").alias("range"), "key", "page"
    )
    listed = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    listed = listed.where("host != ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("key", host_key(F.col("host")))
    # Every key of the host's subdomains sorts between its own key and that key with the last character there is.
    end = F.concat("key", F.lit("\U0010ffff"))
    listed = listed.withColumns({"first": first("key"), "last": last(end)}).select(
        F.explode(F.sequence("first", "last")).alias("range"), "key", F.struct("host", "path", "verdict").alias("rule")
    )

    def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
        active: list[HostRules] = []
        for _, key, page, rule in rows:
            while active and not key.startswith(active[-1].key):
                active.pop()
            if rule:
                if not active or active[-1].key != key:
                    active.append(HostRules(key, rule["host"]))
                active[-1].add(rule["path"], rule["verdict"])
                continue
            fits = [(host, path) for host in active if (path := host.longest(page["path"])) is not None]
            if fits:
                host, path = max(fits, key=lambda fit: (len(fit[0].host) + len(fit[1]), len(fit[0].host)))
                yield (*page.values(), host.host + path, host.verdicts[path])
            else:
                yield (*page.values(), None, default)

    dealt = pages.unionByName(listed, allowMissingColumns=True).repartitionById(ranges, "range")
    schema = known.schema.add("rule", "string").add("verdict", "string")
    # Nulls sort first: the rules of a host come before the URLs on it.
    return map_rows(dealt.sortWithinPartitions("key", F.col("page").isNotNull()), sweep, schema)


def _bounds(keys: DataFrame, ranges: int) -> list[str]:
    """The keys that part ``ranges`` ranges with about as many rows each, from a bounded sample."""
    share = SAMPLE_URLS / max(keys.count(), SAMPLE_URLS)
    drawn = sorted(key for (key,) in (keys if share == 1 else keys.sample(share, seed=1)).collect())
    return [drawn[len(drawn) * at // ranges] for at in range(1, ranges)] if drawn else []


def _position(bounds: list[str], side: str) -> Callable[..., Column]:
    """How many of ``bounds`` are below a key (``left``), or not above it (``right``)."""
    sorted_bounds = np.array(bounds, dtype=object)

    def position(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(sorted_bounds, keys.to_numpy(dtype=object), side=side).astype("int32"))

    return F.pandas_udf(position, "int")
