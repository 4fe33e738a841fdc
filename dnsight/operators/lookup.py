"""Name resolution from stored answers and longest-prefix geolocation.

Resolution reduces the answer table to one address per lookup key (the
lowest valid IPv4 by value) before joining, so repeats and row order in
the answers cannot change a result.

Blocks nest, and the longest match wins. They are first flattened: at each
address where a block begins or ends, the innermost block there is looked up, and
it holds until the next such address. Addresses are then merged with these places
in numeric order. The merge is split by the first 16 bits, where every part starts
with a place of its own, so each address is shuffled once, as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions.addresses import cidr_length, cidr_network, ipv4_number, prefix_of
from dnsight.functions.domains import lookup_key

PLACE_COLUMNS = ("country", "city", "lat", "long")

#: Addresses that share all bits but these are merged with the places in one sorted run.
RUN_BITS = 16


def best_answers(resolutions: DataFrame) -> DataFrame:
    """One answer per lookup key: the valid IPv4 address lowest by value, as stored."""
    r = resolutions.select(
        lookup_key("domain").alias("_key"), F.col("ip"), ipv4_number("ip").alias("_num")
    ).where(F.col("_key").isNotNull() & F.col("_num").isNotNull())
    return r.groupBy("_key").agg(
        F.min_by(F.col("ip"), F.struct(F.col("_num"), F.col("ip"))).alias("target_ip")
    )


def resolve(
    df: DataFrame,
    resolutions: DataFrame,
    domain_col: str = "clean_domain",
    on_missing: str = "safe",
) -> DataFrame:
    """Add ``target_ip``; a domain without answer gets NULL (safe) or fails the job (strict)."""
    if on_missing not in ("safe", "strict"):
        raise ValueError("on_missing must be 'safe' or 'strict'")
    best = best_answers(resolutions)
    keyed = df.withColumn("_key", lookup_key(domain_col))
    out = keyed.join(best, "_key", "left").drop("_key")
    if on_missing == "strict":
        ip = F.col("target_ip")
        msg = F.concat(F.lit("no stored address for domain "), F.coalesce(F.col(domain_col), F.lit("NULL")))
        out = out.withColumn("target_ip", F.when(ip.isNull(), F.raise_error(msg)).otherwise(ip))
    return out


def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Parsed blocks, one row per (length, prefix); malformed rows are ignored."""
    b = blocks.select(
        "network",
        cidr_length("network").alias("_len"),
        cidr_network("network").alias("_net"),
        *PLACE_COLUMNS,
    ).where(F.col("_len").isNotNull())
    b = b.withColumn("_prefix", prefix_of("_net", "_len"))
    return b.groupBy("_len", "_prefix").agg(
        F.min_by(F.struct(*PLACE_COLUMNS), F.col("network")).alias("_place")
    )


def flat_places(blocks: DataFrame) -> DataFrame:
    """``_num, _place``: the place that holds from an address on, NULL where no block is.

    There is a row for each address at which a block starts or ends, and for the
    first address of each run of 65536 that a block covers.
    """
    valid = valid_blocks(blocks)
    first = F.expr("shiftleft(_prefix, 32 - _len)")
    after = first + F.expr("shiftleft(1L, 32 - _len)")
    runs = F.transform(F.sequence(F.shiftright(first, RUN_BITS), F.shiftright(after - 1, RUN_BITS)), lambda run: run * (1 << RUN_BITS))
    edges = F.filter(F.concat(F.array(first, after), runs), lambda at: at >= first)
    points = valid.select(F.explode(edges).alias("_num")).distinct()
    lengths = points.select("_num", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("_len"))
    hits = lengths.withColumn("_prefix", prefix_of("_num", "_len")).join(valid, ["_len", "_prefix"])
    inner = hits.groupBy("_num").agg(F.max_by("_place", "_len").alias("_place"))
    return points.join(inner, "_num", "left")


def locate_addresses(addresses: DataFrame, blocks: DataFrame, ip_col: str = "target_ip") -> DataFrame:
    """Distinct addresses of ``ip_col`` with the place of their longest matching block."""
    a = addresses.select(F.col(ip_col).alias("_ip")).where(F.col("_ip").isNotNull()).distinct()
    a = a.withColumn("_num", ipv4_number("_ip")).where(F.col("_num").isNotNull())
    places = flat_places(blocks).select("_num", F.struct("_place").alias("_from"))
    in_order = Window.partitionBy(F.shiftright("_num", RUN_BITS)).orderBy("_num", F.col("_from").isNull())
    merged = a.unionByName(places, allowMissingColumns=True)
    found = merged.withColumn("_from", F.last("_from", ignorenulls=True).over(in_order)).where("_ip is not null")
    return found.select("_ip", *[F.col(f"_from._place.{c}").alias(c) for c in PLACE_COLUMNS])


def geolocate(df: DataFrame, blocks: DataFrame, ip_col: str = "target_ip") -> DataFrame:
    """Add ``country, city, lat, long`` for ``ip_col``; all NULL when nothing contains it."""
    places = locate_addresses(df, blocks, ip_col)
    out = df.join(places, df[ip_col] == places["_ip"], "left").drop("_ip")
    return out
