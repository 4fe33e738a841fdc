"""Daily-volume statistics and distribution tests per device.

Statistics are over active days or hours only. Medians are exact and
interpolated; Spark's ``percentile`` keeps a value -> count map per
group, so its memory is bounded by distinct daily counts, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.numeric import round_half_away, upper_gamma_q
from dnsight.operators.enrich import exclude_devices
from dnsight.operators.series import daily_counts


def named_daily(v: DataFrame) -> DataFrame:
    """Queries per named device and local date."""
    return daily_counts(v).where(F.col("device").isNotNull())


def daily_median_max(v: DataFrame, exclude: Sequence[str] = ("Smart Plug",)) -> DataFrame:
    """Median and largest daily count per named device, median first."""
    d = exclude_devices(named_daily(v), exclude)
    return (
        d.groupBy("device")
        .agg(
            F.median("num_queries").cast("double").alias("median_daily_queries"),
            F.max("num_queries").alias("max_daily_queries"),
        )
        .orderBy(F.desc("median_daily_queries"), "device")
    )


def device_stats(v: DataFrame) -> DataFrame:
    """Daily volume statistics per named device, busiest first.

    ``std_dev`` is the sample deviation rounded half away from zero to two
    places; ``cv`` divides that rounded value by the median.
    """
    d = named_daily(v)
    g = d.groupBy("device").agg(
        F.median("num_queries").cast("double").alias("median_daily_queries"),
        F.sum("num_queries").alias("total_queries"),
        F.count(F.lit(1)).alias("days_online"),
        F.max("num_queries").alias("max_queries"),
        F.min("num_queries").alias("min_queries"),
        round_half_away(F.stddev_samp("num_queries"), 2).alias("std_dev"),
    )
    med = F.col("median_daily_queries")
    cv = F.when(
        F.col("std_dev").isNotNull() & (med != 0),
        round_half_away(F.try_divide(F.col("std_dev"), med) * F.lit(100.0), 2),
    )
    return g.select(
        "device",
        "median_daily_queries",
        (F.col("total_queries") / F.col("days_online")).alias("mean"),
        "max_queries",
        "min_queries",
        "std_dev",
        cv.alias("cv"),
        "total_queries",
        "days_online",
    ).orderBy(F.desc("total_queries"), "device")


def uniformity_test(h: DataFrame, devices: Sequence[str] = ("3D-Printer",)) -> DataFrame:
    """Chi-square goodness of fit of active-hour counts against their mean.

    chi2 = n * var_pop / mean, dof = n - 1, p = Q(dof/2, chi2/2); NULL p for dof 0.
    An empty device list tests every named device.
    """
    s = h.where(F.col("device").isNotNull())
    if devices:
        s = s.where(F.col("device").isin(list(devices)))
    g = s.groupBy("device").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("num_queries").alias("m"),
        F.var_pop("num_queries").alias("vp"),
    )
    chi2 = (F.col("n") * F.col("vp") / F.col("m")).cast("double")
    dof = (F.col("n") - 1).cast("long")
    return g.select(
        "device",
        chi2.alias("chi2"),
        dof.alias("dof"),
        F.when(dof > 0, upper_gamma_q(dof / 2.0, chi2 / 2.0)).alias("p_value"),
    )


def baseline_shift(v_all_time: DataFrame, split_date: str = "2026-04-23") -> DataFrame:
    """Median daily count before and on/after ``split_date`` per named device."""
    d = named_daily(v_all_time)
    split = tu.date_literal(split_date)
    g = d.groupBy("device").agg(
        F.median(F.when(F.col("date") < split, F.col("num_queries"))).cast("double").alias(
            "median_before"
        ),
        F.median(F.when(F.col("date") >= split, F.col("num_queries"))).cast("double").alias(
            "median_after"
        ),
    )
    ratio = F.when(F.col("median_before") != 0, F.try_divide("median_after", "median_before"))
    return g.withColumn("ratio", ratio)


def day_group_uplift(
    v: DataFrame, dows: Sequence[int] = (5, 6, 0), exclude: Sequence[str] = ("Smart Plug",)
) -> DataFrame:
    """Mean daily network total on a weekday group against the other days."""
    c = exclude_devices(v.withColumn("device", F.col("friendly_name")), exclude)
    daily = c.groupBy(tu.local_date("date_time").alias("date")).agg(
        F.count(F.lit(1)).alias("total")
    )
    in_group = tu.day_of_week(F.col("date").cast("timestamp_ntz")).isin(list(dows))
    g = daily.agg(
        F.avg(F.when(in_group, F.col("total"))).alias("mean_in_group"),
        F.avg(F.when(~in_group, F.col("total"))).alias("mean_other"),
    )
    uplift = F.when(
        F.col("mean_other") != 0,
        F.try_divide(F.lit(100.0) * (F.col("mean_in_group") - F.col("mean_other")), "mean_other"),
    )
    return g.withColumn("uplift_pct", uplift)


def sporadic_devices(v: DataFrame, max_days: int = 2) -> DataFrame:
    """Named devices active on at most ``max_days`` dates, with their longest absence."""
    days = named_daily(v).select("device", "date")
    counted = days.withColumn("days_online", F.count(F.lit(1)).over(Window.partitionBy("device")))
    few = counted.where(F.col("days_online") <= F.lit(max_days))
    w = Window.partitionBy("device").orderBy("date")
    gaps = few.withColumn("_gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy("device").agg(
        F.count(F.lit(1)).alias("days_online"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def approx_daily_quantiles(v: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of each named device's daily counts, from a sketch.

    The rank error is at most ``days / accuracy``.
    """
    d = named_daily(v)
    g = d.groupBy("device").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("num_queries", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select(
        "device",
        "days",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
    )


def approx_distinct_domains(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw domains per device (NULL device its own group)."""
    return v.groupBy(F.col("friendly_name").alias("device")).agg(
        F.approx_count_distinct("domain", rsd).cast("double").alias("distinct_domains_est")
    )


def volume_shift_dates(v_all_time: DataFrame, min_days: int = 7) -> DataFrame:
    """The date on which each named device's daily volume changed most lastingly.

    Each active day with at least ``min_days`` active days before it and from
    it on may split the history. The best split leaves the least squared
    spread of the counts' logarithms around the mean of their own side; of
    equally good ones the earliest is taken.
    """
    days = named_daily(v_all_time).withColumn("_ln", F.ln("num_queries"))
    by_date = Window.partitionBy("device").orderBy("date")
    sides = {
        "before": by_date.rowsBetween(Window.unboundedPreceding, -1),
        "after": by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    }
    split = days.select(
        "device",
        "date",
        *[F.count("_ln").over(w).alias(f"days_{side}") for side, w in sides.items()],
        *[F.avg("_ln").over(w).alias(f"mean_{side}") for side, w in sides.items()],
        *[F.var_pop("_ln").over(w).alias(f"variance_{side}") for side, w in sides.items()],
    ).where(f"days_before >= {int(min_days)} and days_after >= {int(min_days)}")
    spread = F.expr("days_before * variance_before + days_after * variance_after")
    least = F.min("_spread").over(Window.partitionBy("device"))
    best = split.withColumn("_spread", spread).withColumn("_least", least)
    first = (
        best.where(F.col("_spread") <= F.col("_least") + 1e-9)
        .groupBy("device")
        .agg(F.min_by(F.struct("*"), "date").alias("s"))
    )
    return first.select(
        "device",
        F.col("s.date").alias("shift_date"),
        (F.col("s.days_before") + F.col("s.days_after")).alias("active_days"),
        F.exp("s.mean_before").alias("typical_before"),
        F.exp("s.mean_after").alias("typical_after"),
        F.exp(F.col("s.mean_after") - F.col("s.mean_before")).alias("ratio"),
    )
