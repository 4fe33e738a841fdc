"""Hourly and daily series, z-scores and flagged hours.

Series are sparse: silent hours and days have no row, never a zero, so
every statistic is over active periods only. Scores are taken over the
aggregated series, never over raw log rows, so the window shuffle moves
one row per device-hour.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import clean_domain
from dnsight.functions.numeric import round_half_away


def hourly_counts(v: DataFrame) -> DataFrame:
    """Queries per device (friendly name, NULL its own group) per local clock hour."""
    return v.groupBy(
        F.col("friendly_name").alias("device"), tu.hour_start("date_time").alias("day_hour")
    ).agg(F.count(F.lit(1)).alias("num_queries"))


def daily_counts(v: DataFrame) -> DataFrame:
    """Queries per device per local date, active days only."""
    return v.groupBy(
        F.col("friendly_name").alias("device"), tu.local_date("date_time").alias("date")
    ).agg(F.count(F.lit(1)).alias("num_queries"))


def with_zscore(
    h: DataFrame, keys: Sequence[str] = ("device",), value: str = "num_queries"
) -> DataFrame:
    """Add ``zscore`` by the population deviation within each group.

    NULL for a NULL device and for a group whose deviation is 0, never NaN.
    """
    w = Window.partitionBy(*keys)
    x = F.col(value)
    s = F.stddev_pop(x).over(w)
    z = F.when(
        F.col(keys[0]).isNotNull() & (s > 0), F.try_divide(x - F.avg(x).over(w), s)
    ).cast("double")
    return h.withColumn("zscore", z)


def anomalous_hours(z: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose z-score reaches the threshold; NULL scores never pass."""
    return z.where(F.col("zscore").isNotNull() & (F.col("zscore") >= F.lit(float(threshold))))


def anomaly_scope(a: DataFrame) -> DataFrame:
    """Distinct non-NULL values of every column of the flagged hours (z rounded to 6 places)."""
    return a.agg(
        F.count_distinct("device").alias("device"),
        F.count_distinct("day_hour").alias("day_hour"),
        F.count_distinct("num_queries").alias("num_queries"),
        F.count_distinct(round_half_away("zscore", 6)).alias("zscore"),
    )


def anomalies_per_device(a: DataFrame, top: int | None = None) -> DataFrame:
    """Flagged hours per device, most first; ``top`` keeps the first k (a top-k report)."""
    out = a.groupBy("device").agg(F.count(F.lit(1)).alias("num_anomalies"))
    out = out.orderBy(F.desc("num_anomalies"), F.asc_nulls_last("device"))
    return out.limit(top) if top is not None else out


def device_zscore_series(
    z: DataFrame, devices: Sequence[str] = ("Digital Photo Frame", "3D-Printer", "Smart Plug")
) -> DataFrame:
    return z.where(F.col("device").isin(list(devices))).orderBy("device", "day_hour")


def anomaly_rate(a: DataFrame, h: DataFrame, window_hours: int = 1343) -> DataFrame:
    """Flagged device-hours against clock hours of the window and against active device-hours."""
    flagged = a.agg(F.count(F.lit(1)).alias("flagged"))
    active = h.where(F.col("device").isNotNull()).agg(F.count(F.lit(1)).alias("device_hours"))
    # ``active`` is a one-row aggregate used as a scalar subquery.
    both = flagged.withColumn("device_hours", active.scalar())
    return both.select(
        "flagged",
        "device_hours",
        (F.lit(100.0) * F.col("flagged") / F.lit(float(window_hours))).alias("pct_of_window"),
        F.try_divide(F.lit(100.0) * F.col("flagged"), F.col("device_hours")).alias(
            "pct_of_device_hours"
        ),
    )


def network_wide_events(
    z: DataFrame, threshold: float = 3.0, min_devices: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Clock hours when at least ``min_devices`` and ``min_share`` of active devices are flagged."""
    g = (
        z.where(F.col("device").isNotNull())
        .groupBy("day_hour")
        .agg(
            F.count_if(F.col("zscore") >= F.lit(float(threshold))).alias("flagged_devices"),
            F.count(F.lit(1)).alias("active_devices"),
        )
        .withColumn("share", F.col("flagged_devices") / F.col("active_devices"))
    )
    return g.where(
        (F.col("flagged_devices") >= F.lit(min_devices)) & (F.col("share") >= F.lit(min_share))
    )


def threshold_sweep(h: DataFrame, thresholds: Sequence[int] = (10, 20, 25)) -> DataFrame:
    """Per device and threshold, hours with strictly more queries than the threshold."""
    aggs = [
        F.count_if(F.col("num_queries") > F.lit(t)).alias(f"_over_{i}")
        for i, t in enumerate(thresholds)
    ]
    per_device = h.where(F.col("device").isNotNull()).groupBy("device").agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(int(t)).alias("threshold"), F.col(f"_over_{i}").alias("flagged_hours"))
            for i, t in enumerate(thresholds)
        ]
    )
    return per_device.select("device", F.inline(cells))


REFINED_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("day_hour", T.TimestampNTZType()),
        T.StructField("num_queries", T.LongType()),
        T.StructField("zscore", T.DoubleType()),
        T.StructField("round", T.IntegerType()),
    ]
)


def _refine_device(threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["num_queries"].to_numpy(dtype="float64")
        rounds = np.zeros(len(x), dtype="int32")
        m = s = None
        rnd = 0
        while True:
            free = rounds == 0
            if free.sum() < 2:
                break
            m_new, s_new = float(x[free].mean()), float(x[free].std(ddof=0))
            if s_new == 0:
                break
            m, s = m_new, s_new
            rnd += 1
            new = free & ((x - m) / s >= threshold)
            if not new.any():
                break
            rounds[new] = rnd
        keep = rounds > 0
        out = pdf.loc[keep, ["device", "day_hour", "num_queries"]].copy()
        out["zscore"] = (x[keep] - m) / s if keep.any() else []
        out["round"] = rounds[keep]
        return out

    return run


def iterative_refinement(h: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Re-score each device after setting flagged hours aside, until nothing new is flagged.

    The work is grouped by device over the hourly series, whose groups are
    bounded by the number of clock hours in the data, not by query volume.
    The z-score of every flagged hour uses the mean and deviation of the
    last round computed for its device.
    """
    series = h.where(F.col("device").isNotNull()).select("device", "day_hour", "num_queries")
    return series.groupBy("device").applyInPandas(_refine_device(float(threshold)), REFINED_SCHEMA)


def flagged_device_hours(
    logs: DataFrame,
    status: DataFrame,
    devices: DataFrame,
    threshold: float = 3.0,
    **view_args,
) -> DataFrame:
    """Logs and device tables to flagged device-hours: view, hourly series, z-scores, filter."""
    from dnsight.operators.enrich import enriched_queries

    v = enriched_queries(logs, status, devices, **view_args)
    return anomalous_hours(with_zscore(hourly_counts(v)), threshold)


def seasonal_zscores(h: DataFrame) -> DataFrame:
    """Score each device-hour against the same device's other hours at that weekday and clock hour.

    A plain z-score over a device's whole history flags every routine
    daily peak (a camera that uploads at 07:00 every morning). Here the
    baseline is the device's other active hours sharing the local weekday
    (Sunday 0) and hour of ``day_hour``. The scored hour is left out of its
    own baseline: within the few weeks of a window it would hide itself.
    Counts vary by about the root of their mean when nothing changes, so the
    deviation is taken as at least that. NULL for a NULL device and for an
    hour without others.
    """
    cal = h.withColumns(
        {"dow": tu.day_of_week("day_hour"), "hour": F.hour("day_hour").cast("int")}
    )
    w = Window.partitionBy("device", "dow", "hour")
    x = F.col("num_queries").cast("double")
    others = F.count(F.lit(1)).over(w) - 1
    mean = F.try_divide(F.sum(x).over(w) - x, others)
    variance = F.try_divide(F.sum(x * x).over(w) - x * x, others) - mean * mean
    z = F.when(F.col("device").isNotNull(), (x - mean) / F.sqrt(F.greatest(variance, mean)))
    return cal.select("device", "day_hour", "dow", "hour", "num_queries", z.alias("zscore"))


def spike_alerts(h: DataFrame, min_hours: int = 10, threshold: float = 3.0) -> DataFrame:
    """Device-hours that stand out from the device's earlier hours alone.

    An hour is scored once ``min_hours`` earlier active hours are known and
    these vary; what comes later never changes its score.
    """
    earlier = (
        Window.partitionBy("device")
        .orderBy("day_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    x = F.col("num_queries")
    scored = h.where(F.col("device").isNotNull()).select(
        "device",
        "day_hour",
        "num_queries",
        F.count(x).over(earlier).alias("earlier_hours"),
        F.try_divide(x - F.avg(x).over(earlier), F.stddev_pop(x).over(earlier)).alias("zscore"),
    )
    # The slack keeps a score that equals the threshold but for rounding.
    return scored.where(
        (F.col("earlier_hours") >= F.lit(min_hours)) & (F.col("zscore") >= F.lit(threshold - 1e-9))
    )


def anomaly_incidents(v: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Runs of flagged hours per device, each with the domain that explains it best.

    Flagged hours that follow each other on the wall clock are one incident.
    Its domain is the one queried most beyond what the device usually asks of
    it in as many unflagged hours. ``network_wide`` tells whether many devices
    spiked in one of its hours.
    """
    # The counts per domain are read by the scores, the usual rates and the incidents.
    asked = (
        v.groupBy(
            F.col("friendly_name").alias("device"),
            tu.hour_start("date_time").alias("day_hour"),
            clean_domain("domain").alias("clean_domain"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    hourly = asked.groupBy("device", "day_hour").agg(F.sum("n").alias("num_queries"))
    scored = with_zscore(hourly)
    wide = network_wide_events(scored, threshold).select("day_hour", F.lit(True).alias("wide"))
    clock = F.floor(tu.wall_seconds("day_hour") / 3600)
    in_order = F.row_number().over(Window.partitionBy("device").orderBy("day_hour"))
    flagged = (
        anomalous_hours(scored, threshold)
        .withColumn("run", clock - in_order)
        .join(wide, "day_hour", "left")
        .checkpoint()
    )
    incidents = flagged.groupBy("device", "run").agg(
        F.min("day_hour").alias("start_hour"),
        F.max("day_hour").alias("end_hour"),
        F.sum("num_queries").alias("num_queries"),
        F.max("zscore").alias("peak_zscore"),
        F.max(F.coalesce("wide", F.lit(False))).alias("network_wide"),
        F.count(F.lit(1)).alias("hours"),
    )
    hours = ["device", "day_hour"]
    quiet = hourly.join(flagged, hours, "left_anti").groupBy("device").agg(
        F.count(F.lit(1)).alias("quiet_hours")
    )
    usual = (
        asked.join(flagged, hours, "left_anti")
        .groupBy(F.col("device").alias("_device"), F.col("clean_domain").alias("_name"))
        .agg(F.sum("n").alias("usual"))
    )
    during = (
        asked.join(flagged.select(*hours, "run"), hours)
        .groupBy("device", "run", "clean_domain")
        .agg(F.sum("n").alias("domain_queries"))
        .join(usual, (F.col("device") == F.col("_device")) & F.col("clean_domain").eqNullSafe(F.col("_name")), "left")
        .join(quiet, "device", "left")
        .join(incidents.select("device", "run", "hours"), ["device", "run"])
    )
    rate = F.coalesce(F.try_divide("usual", "quiet_hours"), F.lit(0.0))
    excess = F.col("domain_queries") - F.col("hours") * rate
    order = F.struct(-F.col("excess_queries"), F.col("clean_domain").isNull(), F.col("clean_domain"))
    cause = (
        during.withColumn("excess_queries", excess)
        .groupBy("device", "run")
        .agg(F.min_by(F.struct("clean_domain", "domain_queries", "excess_queries"), order).alias("c"))
    )
    return incidents.join(cause, ["device", "run"]).select(
        "device", "start_hour", "end_hour", "num_queries", "peak_zscore", "network_wide", "c.*"
    )
