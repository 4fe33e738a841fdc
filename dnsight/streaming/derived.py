"""Series kept current as log batches are stored: hourly counts, outage hours, sessions.

Every batch adds an *increment* to each series. Increments are committed whole, and
merged as they become many, so that a reader opens few of them after any number of
batches (``dnsight.sources.committed``). Readers fold what is left:

* hourly counts and outage hours are sums over increments, with outage
  clients kept per (hour, client) so distinct clients stay exact;
* retry sessions keep per-bucket segments; a batch recomputes only the
  (device, domain, bucket) cells that received rows, from every stored
  row of those cells, and readers take each cell's latest version before
  stitching sessions. A late row that closes a gap therefore merges
  sessions in the result, and no hot group is ever sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsight.functions import timeutil as tu
from dnsight.operators import sessions, series
from dnsight.operators.enrich import enriched_queries
from dnsight.sources import committed
from dnsight.streaming.logstore import BATCH, DATE, read_store

SESSION_KEYS = ("device", "domain")


@dataclass
class Series:
    """A stored series: where it lies, its columns, and how its increments become one."""

    path: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]

    def add(self, increment: DataFrame, batch_id: int) -> None:
        committed.add_increment(increment, self.path, batch_id, self.schema, self.fold)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.fold(committed.read_parts(spark, self.path, self.schema))


def summed(keys: Sequence[str], *counts: str) -> Callable[[DataFrame], DataFrame]:
    """Increments whose ``counts`` add up for equal ``keys``."""
    return lambda df: df.groupBy(*keys).agg(*(F.sum(c).cast("long").alias(c) for c in counts))


# ---- hourly series -------------------------------------------------------


def hourly_increment(new_rows: DataFrame, status: DataFrame, devices: DataFrame, **view) -> DataFrame:
    v = enriched_queries(new_rows, status, devices, dedupe=False, **view)
    return series.hourly_counts(v)


# ---- outage hours --------------------------------------------------------


def outage_increments(
    new_rows: DataFrame, codes: Sequence[int] = (15, 17), tz: str = tu.DEFAULT_ZONE
) -> tuple[DataFrame, DataFrame]:
    """Per batch: queries per local hour, and outage-sign queries per (hour, client)."""
    lg = new_rows.withColumn("day_hour", tu.hour_start(tu.local_time(F.col("timestamp"), tz)))
    totals = lg.groupBy("day_hour").agg(F.count(F.lit(1)).alias("total_queries"))
    outage = (
        lg.where(F.col("status").isin(list(codes)))
        .groupBy("day_hour", "client")
        .agg(F.count(F.lit(1)).alias("outage_queries"))
    )
    return totals, outage


def outage_hours(totals: DataFrame, by_client: DataFrame) -> DataFrame:
    """Outage hours from both folded series: counts sum, clients are counted once."""
    outage = by_client.groupBy("day_hour").agg(
        F.sum("outage_queries").cast("long").alias("outage_queries"),
        F.count_distinct("client").alias("clients"),
    )
    j = outage.join(totals, "day_hour")
    return j.select(
        "day_hour",
        "outage_queries",
        "total_queries",
        "clients",
        (F.col("outage_queries") / F.col("total_queries")).alias("share"),
    )


# ---- retry sessions ------------------------------------------------------


def _nearby_dates(dates: list) -> list:
    """The batch dates and their neighbours: a wall-clock bucket never spans more."""
    out = set()
    for d in dates:
        for k in (-1, 0, 1):
            out.add(d + dt.timedelta(days=k))
    return sorted(out)


def session_segment_increment(
    spark: SparkSession,
    store: str,
    new_rows: DataFrame,
    dates: list,
    batch_id: int,
    status: DataFrame,
    devices: DataFrame,
    gap_seconds: int = 300,
    bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS,
    **view,
) -> DataFrame:
    """Recomputed segments of every (device, domain, bucket) cell the batch touched."""
    keys = list(SESSION_KEYS)
    fresh = sessions.bucket_rows(
        enriched_queries(new_rows, status, devices, dedupe=False, **view), keys, bucket_seconds
    )
    touched = fresh.select(*keys, "_b").distinct()
    stored = read_store(spark, store, with_batch=True).where(
        F.col(DATE).isin(_nearby_dates(dates)) & (F.col(BATCH) <= F.lit(batch_id))
    )
    rows = sessions.bucket_rows(
        enriched_queries(stored, status, devices, dedupe=False, **view), keys, bucket_seconds
    )
    t = touched.select(*[F.col(c).alias(f"_k_{c}") for c in (*keys, "_b")])
    cond = [rows[c].eqNullSafe(t[f"_k_{c}"]) for c in (*keys, "_b")]
    cells = rows.join(t, cond, "left_semi")
    return sessions.bucket_segments(cells, keys, gap_seconds).withColumn(BATCH, F.lit(batch_id).cast("long"))


def latest_cells(segments: DataFrame) -> DataFrame:
    """The segments of each cell's last batch."""
    latest = F.max(BATCH).over(Window.partitionBy(*SESSION_KEYS, "_b"))
    return segments.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest")


def retry_sessions(segments: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions stitched from the latest segments of every cell."""
    return sessions.sessions_from_segments(segments.drop(BATCH), list(SESSION_KEYS), gap_seconds)
