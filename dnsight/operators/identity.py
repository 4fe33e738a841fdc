"""Who is behind an address: the device seen there last, or the device that asks alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import ascii_lower, clean_domain
from dnsight.operators.enrich import distinct_logs

_DAY = 86400
#: Domains that the clients of a block hold together, on average at most.
BLOCK_DOMAINS = 2_000_000


def sighting_spans(observations: DataFrame, devices: DataFrame) -> DataFrame:
    """For each address, which device held it from when until when, in epoch seconds.

    A sighting holds until the next one at its address; the last one is open. Of
    sightings at the same moment the greatest hardware address counts.
    """
    hwaddr = F.lower("hwaddr")
    seen = (
        observations.where("ip is not null and seen_at is not null")
        .groupBy("ip", "seen_at")
        .agg(F.max(hwaddr).alias("hwaddr"))
        .withColumn("since", F.ceil(F.timestamp_diff("MICROSECOND", tu.epoch_ntz(), "seen_at") / 1e6))
        .withColumn("until", F.lead("since").over(Window.partitionBy("ip").orderBy("seen_at")))
        .where("until is null or until > since")
    )
    register = devices.groupBy(hwaddr.alias("hwaddr"), "ip").agg(
        F.min_by(F.struct("friendly_name", "device_type"), "id").alias("device")
    )
    return seen.join(register, ["hwaddr", "ip"], "left").select(
        "ip", "since", "until", "hwaddr", "seen_at", "device.friendly_name", "device.device_type"
    )


def attributed_queries(
    logs: DataFrame, observations: DataFrame, devices: DataFrame, tz: str = tu.DEFAULT_ZONE
) -> DataFrame:
    """Each query with the device last seen at its address by then.

    The spans are cut at midnights, so a query meets only the few spans of its
    address and day, and a busy address is spread over its days.
    """
    rows = distinct_logs(logs.select("id", "timestamp", "client", "domain"))
    first, last = logs.agg(F.min("timestamp"), F.max("timestamp")).first()
    first, last = F.lit(first or 0), F.lit(last or 0)
    day = lambda second: F.floor(second / _DAY)
    spans = (
        sighting_spans(observations, devices)
        .where((F.col("since") <= last) & (F.coalesce("until", last + 1) > first))
        .withColumn("day", F.explode(F.sequence(
            day(F.greatest("since", first)), day(F.least(F.coalesce(F.col("until") - 1, last), last)))))
    )
    rows = rows.withColumn("day", day(F.col("timestamp")))
    same = (
        (rows["client"] == spans["ip"]) & (rows["day"] == spans["day"]) & (rows["timestamp"] >= spans["since"])
        & (spans["until"].isNull() | (rows["timestamp"] < spans["until"]))
    )
    return rows.join(spans, same, "left").select(
        "id", tu.local_time(F.col("timestamp"), tz).alias("date_time"), "client", "domain",
        "hwaddr", "seen_at", "friendly_name", "device_type",
    )


def _best_matches(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
    """For each client of ``ours`` the one of ``theirs`` whose set of domains is most like its own."""
    theirs = theirs.sort_values("client", ignore_index=True)
    names, sizes = theirs["client"], theirs["size"].to_numpy()
    found = []
    if len(ours) and len(theirs):
        domains = np.concatenate(theirs["domains"].to_list())
        by_domain = np.argsort(domains, kind="stable")
        holders = np.repeat(np.arange(len(theirs)), theirs["domains"].map(len))[by_domain]
        domains = domains[by_domain]
        for client, size, own in zip(ours["client"], ours["size"], ours["domains"]):
            spans = zip(np.searchsorted(domains, own, "left"), np.searchsorted(domains, own, "right"))
            shared = np.bincount(np.concatenate([holders[start:end] for start, end in spans]), minlength=len(theirs))
            similarity = shared / (size + sizes - shared)
            alike = np.flatnonzero(similarity == similarity.max())
            # Of equal ones the first has the smallest name.
            best = alike[np.argmax(shared[alike])]
            if shared[best]:
                found.append((client, names[best], shared[best], similarity[best]))
    return pd.DataFrame(found, columns=["client", "match_client", "shared_domains", "similarity"])


def identify_clients(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """For each client without a name, the named one whose set of domains is most like its own.

    Similarity is the number of domains that both asked for, over those that either did.
    The search is exact. Each client's domains are gathered as numbers, and blocks of
    unnamed clients meet blocks of named ones. A task counts what two blocks share and
    keeps the best match of each client, so no table of pairs is ever written.
    """
    named = devices.where("friendly_name is not null").groupBy(F.col("ip").alias("client")).agg(
        F.min_by(F.struct("friendly_name", "device_type"), "id").alias("device")
    )
    asked = (
        logs.where("client is not null and domain is not null")
        .select("client", ascii_lower(clean_domain("domain")).alias("domain"))
        .distinct()
        .join(named.select("client", F.lit(True).alias("named")), "client", "left")
        .withColumn("named", F.col("named").isNotNull())
    )
    # Domains that only one side asks for count in the sizes alone.
    numbers = (
        asked.groupBy("domain").agg(F.min("named").alias("all_named"), F.max("named").alias("any_named"))
        .where("any_named and not all_named")
        .select("domain", F.monotonically_increasing_id().alias("number"))
        .checkpoint()
    )
    sets = (
        asked.join(numbers, "domain", "left")
        .groupBy("client", "named")
        .agg(F.count(F.lit(1)).alias("size"), F.collect_list("number").alias("domains"))
        .checkpoint()
    )
    held = {r.named: r.held for r in sets.groupBy("named").agg(F.sum(F.size("domains")).alias("held")).collect()}
    blocks = max(2 * logs.sparkSession.sparkContext.defaultParallelism, held.get(False, 0) // BLOCK_DOMAINS)
    match_blocks = 1 + held.get(True, 0) // BLOCK_DOMAINS

    def dealt(named: bool) -> GroupedData:
        """Clients of one side, each for all blocks of the other."""
        own = lambda count: F.pmod(F.xxhash64("client"), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        rows = sets.where((F.col("named") == named) & (F.size("domains") > 0)).select(
            "client", "size", "domains",
            (every(blocks) if named else own(blocks)).alias("block"),
            (own(match_blocks) if named else every(match_blocks)).alias("match_block"),
        )
        return rows.repartition(blocks * match_blocks, "block", "match_block").groupBy("block", "match_block")

    matches = dealt(False).cogroup(dealt(True)).applyInPandas(
        _best_matches, "client string, match_client string, shared_domains long, similarity double"
    )
    order = F.struct(-F.col("similarity"), -F.col("shared_domains"), F.col("match_client"))
    best = matches.groupBy("client").agg(
        F.min_by(F.struct("match_client", "shared_domains", "similarity"), order).alias("best")
    ).select("client", "best.*")
    clients = sets.where(~F.col("named")).select("client", F.col("size").alias("num_domains"))
    names = named.select(F.col("client").alias("match_client"), "device")
    return clients.join(best, "client", "left").join(names, "match_client", "left").select(
        "client", "num_domains", "match_client", F.col("device.friendly_name").alias("match_name"),
        F.col("device.device_type").alias("match_type"),
        F.coalesce("shared_domains", F.lit(0).cast("long")).alias("shared_domains"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )
