"""Gap-based sessions and query cadence, split so no hot group lands in one task.

A device stuck in a retry loop can send a large share of all queries to
one domain. Sorting that group's rows in one window task would not scale,
so rows are first cut into fixed wall-clock buckets per group. Gaps and
session breaks inside a bucket come from a window over ``(group, bucket)``;
each bucket then collapses into a few *segments* (runs without a break),
and only the segments, at most ``bucket_seconds / gap_seconds + 1`` per
bucket, are stitched across bucket edges by a window over the group.
No row ever needs to be joined back.

Gaps are measured on local wall-clock time, so a gap across a
daylight-saving change is off by an hour, as in the view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.numeric import round_half_away

DEFAULT_BUCKET_SECONDS = 600


def _keyed_rows(
    v: DataFrame, keys: Sequence[str], bucket_seconds: int, time_col: str, order_col: str
) -> DataFrame:
    if 3600 % bucket_seconds:
        raise ValueError("bucket_seconds must divide 3600")
    rows = v
    if "device" in keys and "device" not in v.columns:
        rows = rows.withColumn("device", F.col("friendly_name"))
    rows = rows.select(*keys, time_col, order_col).withColumn("_t", tu.wall_seconds(time_col))
    return rows.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds)))


def _inner_gaps(rows: DataFrame, keys: Sequence[str], order_col: str, gap_seconds: int) -> DataFrame:
    """Gap to the previous row of the same bucket, and segment number within the bucket."""
    w = Window.partitionBy(*keys, "_b").orderBy("_t", order_col)
    gap = F.col("_t") - F.lag("_t").over(w)
    rows = rows.withColumn("_gap", gap)
    brk = F.when(F.col("_gap") >= F.lit(gap_seconds), 1).otherwise(0)
    return rows.withColumn(
        "_seg", F.sum(brk).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def _segments(rows: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int) -> DataFrame:
    """One row per run of a bucket with no break inside; the run's first gap is left out."""
    inner = F.col("_gap").isNotNull() & (F.col("_gap") < F.lit(gap_seconds))
    return rows.groupBy(*keys, "_b", "_seg").agg(
        F.min("_t").alias("_t0"),
        F.max("_t").alias("_t1"),
        F.min(time_col).alias("_start"),
        F.max(time_col).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(inner, F.col("_gap"))).alias("_gsum"),
        F.count(F.when(inner, F.col("_gap"))).alias("_gcnt"),
        F.max(F.when(inner, F.col("_gap"))).alias("_gmax"),
    )


def _stitched(segments: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Lead gap of each segment and its session number across bucket edges."""
    w = Window.partitionBy(*keys).orderBy("_b", "_seg")
    seg = segments.withColumn("_lead", F.col("_t0") - F.lag("_t1").over(w))
    new = F.when(F.col("_lead").isNull() | (F.col("_lead") >= F.lit(gap_seconds)), 1).otherwise(0)
    return seg.withColumn(
        "session_num",
        F.sum(new).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
    )


def bucket_rows(
    v: DataFrame,
    keys: Sequence[str] = ("device", "domain"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    time_col: str = "date_time",
    order_col: str = "id",
) -> DataFrame:
    """View rows with their group keys, wall-clock seconds ``_t`` and bucket ``_b``."""
    return _keyed_rows(v, list(keys), bucket_seconds, time_col, order_col)


def bucket_segments(
    rows: DataFrame,
    keys: Sequence[str] = ("device", "domain"),
    gap_seconds: int = 300,
    time_col: str = "date_time",
    order_col: str = "id",
) -> DataFrame:
    """Collapse bucketed rows into runs without a break, one row per (group, bucket, run).

    A bucket's segments depend only on that bucket's rows, so an
    incremental job can recompute just the buckets that received rows.
    """
    keys = list(keys)
    return _segments(_inner_gaps(rows, keys, order_col, gap_seconds), keys, time_col, gap_seconds)


def sessions_from_segments(
    segments: DataFrame, keys: Sequence[str] = ("device", "domain"), gap_seconds: int = 300
) -> DataFrame:
    """Stitch bucket segments across bucket edges into numbered sessions."""
    keys = list(keys)
    seg = _stitched(segments, keys, gap_seconds)
    lead = F.col("_lead")
    s = seg.groupBy(*keys, "session_num").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("query_count"),
        F.max(F.greatest(F.col("_gmax"), lead)).alias("_max"),
        (F.sum(F.coalesce(F.col("_gsum"), F.lit(0))) + F.sum(F.coalesce(lead, F.lit(0)))).alias(
            "_sum"
        ),
        (F.sum("_gcnt") + F.count(lead)).alias("_cnt"),
    )
    return s.select(
        *keys,
        "session_num",
        "session_start",
        "session_end",
        F.col("query_count").cast("long").alias("query_count"),
        F.col("_max").cast("long").alias("session_gap"),
        round_half_away(F.try_divide(F.col("_sum"), F.col("_cnt")), 0).cast("long").alias(
            "avg_gap_sec"
        ),
    )


def retry_sessions(
    v: DataFrame,
    keys: Sequence[str] = ("device", "domain"),
    gap_seconds: int = 300,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    time_col: str = "date_time",
    order_col: str = "id",
) -> DataFrame:
    """Split each group's queries into sessions broken by idle gaps of ``gap_seconds`` or more.

    Sessions are numbered from 1 in time order. ``session_gap`` and
    ``avg_gap_sec`` cover the gaps of the session's rows including the idle
    gap before it, rounded half away from zero; both are NULL for a
    one-row first session. Tied times share a session.
    """
    rows = bucket_rows(v, keys, bucket_seconds, time_col, order_col)
    seg = bucket_segments(rows, keys, gap_seconds, time_col, order_col)
    return sessions_from_segments(seg, keys, gap_seconds)


def query_cadence(
    v: DataFrame,
    keys: Sequence[str] = ("device", "domain"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    time_col: str = "date_time",
    order_col: str = "id",
) -> DataFrame:
    """Per group: queries, exact interpolated median gap, and queries per active clock hour.

    The median is taken over a (gap value, count) table with a weighted
    ``percentile``; a group's distinct gaps are few, since they sum to at
    most its time span.
    """
    keys = list(keys)
    rows = _keyed_rows(v, keys, bucket_seconds, time_col, order_col)
    w = Window.partitionBy(*keys, "_b").orderBy("_t", order_col)
    gaps = rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(w))
    # The raw rows are sorted once, per (group, bucket). Gaps inside a bucket
    # are whole seconds summing to under an hour, so a bucket holds few
    # distinct gaps and the (group, bucket, gap) cells grow with the time
    # span, not the traffic. They are checkpointed to the shared folder, so
    # the gap histogram, the bucket chain and the sizes all read one written
    # table and the raw rows are sorted only once.
    cells = (
        gaps.groupBy(*keys, "_b", "_gap")
        .agg(F.min("_t").alias("_t0"), F.max("_t").alias("_t1"), F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    buckets = cells.groupBy(*keys, "_b").agg(
        F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1"), F.sum("_n").alias("_n")
    )
    chain = Window.partitionBy(*keys).orderBy("_b")
    leads = (
        buckets.select(*keys, (F.col("_t0") - F.lag("_t1").over(chain)).alias("gap"))
        .where(F.col("gap").isNotNull())
        .groupBy(*keys, "gap")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    inner = (
        cells.where(F.col("_gap").isNotNull())
        .groupBy(*keys, F.col("_gap").alias("gap"))
        .agg(F.sum("_n").alias("freq"))
    )
    freq = inner.unionByName(leads).groupBy(*keys, "gap").agg(F.sum("freq").alias("freq"))
    medians = freq.groupBy(*keys).agg(
        F.percentile(F.col("gap").cast("double"), 0.5, F.col("freq")).alias("median_gap_sec")
    )
    # Buckets divide the hour, so every bucket lies inside one clock hour.
    sizes = buckets.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("num_queries"),
        F.count_distinct(F.floor(F.col("_t0") / F.lit(3600))).alias("_hours"),
    )
    out = sizes.join(medians, on=[sizes[k].eqNullSafe(medians[k]) for k in keys], how="left")
    return out.select(
        *[sizes[k] for k in keys],
        "num_queries",
        F.col("median_gap_sec").cast("double").alias("median_gap_sec"),
        (F.col("num_queries") / F.col("_hours")).alias("queries_per_active_hour"),
    )
