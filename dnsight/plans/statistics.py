"""Jobs: daily statistics, distribution tests, baseline shifts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import series, statistics
from dnsight.plans import common


def daily_median_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.daily_median_max(common.view(spark, data_dir))


def device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.device_stats(common.view(spark, data_dir))


def uniformity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.uniformity_test(series.hourly_counts(common.view(spark, data_dir)))


def baseline_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.baseline_shift(common.view(spark, data_dir, start=None, end=None))


def volume_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of each device's most lasting change in daily volume."""
    return statistics.volume_shift_dates(common.view(spark, data_dir, start=None, end=None))


def day_group_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.day_group_uplift(common.view(spark, data_dir))


def sporadic_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.sporadic_devices(common.view(spark, data_dir, dedupe=False))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_daily_quantiles(common.view(spark, data_dir))


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_distinct_domains(common.view(spark, data_dir, dedupe=False))


# Reference SQL (DuckDB) for the per-device daily statistics.
_DAILY_CTE = """,
daily AS (
    SELECT device, date, CAST(count(*) AS BIGINT) AS n FROM vc WHERE device IS NOT NULL
    GROUP BY device, date
)
"""
DAILY_MEDIAN_MAX_SQL = common.with_view(
    _DAILY_CTE
    + """SELECT device, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_daily_queries,
       max(n) AS max_daily_queries
FROM daily WHERE device <> 'Smart Plug' GROUP BY device
ORDER BY median_daily_queries DESC, device"""
)
DEVICE_STATS_SQL = common.with_view(
    _DAILY_CTE
    + """, s AS (
    SELECT device, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_daily_queries,
           CAST(sum(n) AS DOUBLE) / count(*) AS mean, max(n) AS max_queries, min(n) AS min_queries,
           round(stddev_samp(n), 2) AS std_dev, CAST(sum(n) AS BIGINT) AS total_queries,
           CAST(count(*) AS BIGINT) AS days_online
    FROM daily GROUP BY device
)
SELECT device, median_daily_queries, mean, max_queries, min_queries, std_dev,
       CASE WHEN std_dev IS NULL OR median_daily_queries = 0 THEN NULL
            ELSE round(std_dev / median_daily_queries * 100, 2) END AS cv,
       total_queries, days_online
FROM s ORDER BY total_queries DESC, device"""
)
SPORADIC_DEVICES_SQL = common.with_view(
    _DAILY_CTE
    + """, g AS (
    SELECT device, date, date - lag(date) OVER (PARTITION BY device ORDER BY date) AS gap FROM daily
)
SELECT device, CAST(count(*) AS BIGINT) AS days_online, min(date) AS first_day,
       max(date) AS last_day, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY device HAVING count(*) <= 2"""
)
