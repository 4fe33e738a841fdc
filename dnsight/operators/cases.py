"""Findings of different kinds joined into cases for someone to look into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import clean_domain

_DAY = 86400
KINDS = ("spikes", "rare_domains", "volume_changes")


def _finding(rows: DataFrame, kind: str, first, last, wide=None) -> DataFrame:
    """Rows as findings of one kind that span the wall-clock seconds ``first`` to ``last``."""
    return rows.select(
        "device", first.alias("first"), last.alias("last"),
        *(F.lit(int(kind == k)).cast("long").alias(k) for k in KINDS),
        (F.lit(False) if wide is None else wide).alias("network_wide"),
    )


def investigation_cases(
    v: DataFrame, incidents: DataFrame, bursts: DataFrame, levels: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Cases: findings about one device that overlap in time, directly or through others.

    Findings are spikes (``incidents``), days of traffic to rarely asked domains
    (``bursts``) and changes of volume (``levels`` that start within the dates). Each
    case tells how much the device asked during it, and which domain it asked most.
    """
    asked = v.withColumn("device", F.col("friendly_name")).withColumn("clean_domain", clean_domain("domain"))
    second = tu.wall_seconds("date_time")
    rare_days = (
        asked.join(bursts.select("device", "clean_domain"), ["device", "clean_domain"])
        .groupBy("device", "clean_domain", tu.local_date("date_time").alias("date"))
        .agg(F.min(second).alias("first"), F.max(second).alias("last"))
    )
    changes = levels.where(
        (F.col("level_no") > 1) & F.col("start_date").between(tu.date_literal(first_date), tu.date_literal(last_date))
    )
    midnight = tu.wall_seconds(F.col("start_date").cast("timestamp_ntz"))
    findings = (
        _finding(incidents, "spikes", tu.wall_seconds("start_hour"), tu.wall_seconds("end_hour") + 3599, F.col("network_wide"))
        .unionByName(_finding(rare_days, "rare_domains", F.col("first"), F.col("last")))
        .unionByName(_finding(changes, "volume_changes", midnight, midnight + _DAY - 1))
    )
    in_order = Window.partitionBy("device").orderBy("first", "last")
    earlier = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > earlier, F.lit(True)).cast("int")
    cases = (
        findings.withColumn("apart", apart)
        .withColumn("case", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("device", "case")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(k).alias(k) for k in KINDS),
             F.max("network_wide").alias("network_wide"))
        .drop("case")
        .checkpoint()
    )
    # Cases are cut at midnights: a query meets only those of its device and day.
    day = lambda seconds: F.floor(seconds / _DAY)
    of_day = cases.select(
        F.col("device").alias("of"), "first", "last", F.explode(F.sequence(day(F.col("first")), day(F.col("last")))).alias("day")
    )
    rows = asked.select("device", "clean_domain", second.alias("second"), day(second).alias("at_day"))
    within = (F.col("device") == F.col("of")) & (F.col("at_day") == F.col("day")) & F.col("second").between(F.col("first"), F.col("last"))
    counts = rows.join(of_day, within).groupBy("device", "first", "clean_domain").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(-F.col("n"), F.col("clean_domain").isNull(), F.col("clean_domain"))
    most = counts.groupBy(F.col("device").alias("of"), F.col("first").alias("since")).agg(
        F.sum("n").alias("num_queries"), F.min_by(F.struct("clean_domain"), order).alias("most")
    )
    at = lambda seconds: F.timestamp_add("SECOND", F.col(seconds), tu.epoch_ntz())
    return cases.join(most, (F.col("device") == F.col("of")) & (F.col("first") == F.col("since")), "left").select(
        "device", at("first").alias("case_start"), at("last").alias("case_end"), *KINDS,
        F.coalesce("num_queries", F.lit(0).cast("long")).alias("num_queries"), "most.clean_domain", "network_wide",
    )
