"""Jobs: hourly series, z-scores, flagged device-hours and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import series
from dnsight.plans import common
from dnsight.sources.tables import run_dir


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_counts(common.view(spark, data_dir))


def _zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.with_zscore(_hourly(spark, data_dir))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.anomalous_hours(_zscores(spark, data_dir))


def anomalous_device_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 3.0
) -> DataFrame:
    """The main job: raw logs and device tables to flagged device-hours.

    The hourly series and the flagged hours are written as Parquet tables
    under ``out_dir`` (a fresh folder in the shared checkpoint location by
    default); the flagged table is returned as read back.
    """
    out_dir = out_dir or run_dir(spark, "anomalous_device_hours")
    hourly = common.write_read(_hourly(spark, data_dir), f"{out_dir}/hourly_series")
    flagged = series.anomalous_hours(series.with_zscore(hourly), threshold)
    return common.write_read(flagged, f"{out_dir}/flagged_hours")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly(spark, data_dir)


def hourly_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zscores(spark, data_dir)


def anomalous_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir)


def anomaly_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.anomaly_scope(_flagged(spark, data_dir))


def anomalies_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.anomalies_per_device(_flagged(spark, data_dir))


def device_zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.device_zscore_series(_zscores(spark, data_dir))


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _hourly(spark, data_dir)
    return series.anomaly_rate(series.anomalous_hours(series.with_zscore(h)), h)


def network_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.network_wide_events(_zscores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.threshold_sweep(_hourly(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged hours joined into incidents, with the domain behind each."""
    return series.anomaly_incidents(common.view(spark, data_dir))


def iterative_anomaly_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.iterative_refinement(_hourly(spark, data_dir))


# Reference SQL (DuckDB) for the hourly series and its z-score flags.
_HOURLY_CTE = """,
hourly AS (
    SELECT friendly_name AS device, date_trunc('hour', date_time) AS day_hour,
           CAST(count(*) AS BIGINT) AS num_queries
    FROM v GROUP BY ALL
),
scored AS (
    SELECT device, day_hour, num_queries,
           CASE WHEN device IS NULL OR sd = 0 THEN NULL
                ELSE (num_queries - mean) / sd END AS zscore
    FROM (SELECT *, avg(num_queries) OVER (PARTITION BY device) AS mean,
                 stddev_pop(num_queries) OVER (PARTITION BY device) AS sd
          FROM hourly)
),
flagged AS (SELECT * FROM scored WHERE zscore >= 3)
"""

HOURLY_COUNTS_SQL = common.with_view(_HOURLY_CTE + "SELECT * FROM hourly")
HOURLY_ZSCORES_SQL = common.with_view(_HOURLY_CTE + "SELECT * FROM scored")
ANOMALOUS_HOURS_SQL = common.with_view(_HOURLY_CTE + "SELECT * FROM flagged")
ANOMALY_SCOPE_SQL = common.with_view(
    _HOURLY_CTE
    + """SELECT CAST(count(DISTINCT device) AS BIGINT) AS device,
       CAST(count(DISTINCT day_hour) AS BIGINT) AS day_hour,
       CAST(count(DISTINCT num_queries) AS BIGINT) AS num_queries,
       CAST(count(DISTINCT round(zscore, 6)) AS BIGINT) AS zscore
FROM flagged"""
)
ANOMALIES_PER_DEVICE_SQL = common.with_view(
    _HOURLY_CTE
    + "SELECT device, CAST(count(*) AS BIGINT) AS num_anomalies FROM flagged GROUP BY device"
)
DEVICE_ZSCORE_SERIES_SQL = common.with_view(
    _HOURLY_CTE
    + """SELECT * FROM scored
WHERE device IN ('Digital Photo Frame', '3D-Printer', 'Smart Plug') ORDER BY device, day_hour"""
)
ANOMALY_RATE_SQL = common.with_view(
    _HOURLY_CTE
    + """, n AS (
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM flagged) AS flagged,
           (SELECT CAST(count(*) AS BIGINT) FROM hourly WHERE device IS NOT NULL) AS device_hours
)
SELECT flagged, device_hours, 100.0 * flagged / 1343 AS pct_of_window,
       CASE WHEN device_hours = 0 THEN NULL ELSE 100.0 * flagged / device_hours END AS pct_of_device_hours
FROM n"""
)
NETWORK_WIDE_EVENTS_SQL = common.with_view(
    _HOURLY_CTE
    + """, e AS (
    SELECT day_hour, CAST(count(*) FILTER (WHERE zscore >= 3) AS BIGINT) AS flagged_devices,
           CAST(count(*) AS BIGINT) AS active_devices
    FROM scored WHERE device IS NOT NULL GROUP BY day_hour
)
SELECT day_hour, flagged_devices, active_devices,
       CAST(flagged_devices AS DOUBLE) / active_devices AS share
FROM e WHERE flagged_devices >= 3 AND CAST(flagged_devices AS DOUBLE) / active_devices >= 0.5"""
)
THRESHOLD_SWEEP_SQL = common.with_view(
    _HOURLY_CTE
    + """SELECT h.device, t.threshold,
       CAST(count(*) FILTER (WHERE h.num_queries > t.threshold) AS BIGINT) AS flagged_hours
FROM hourly h CROSS JOIN (SELECT CAST(x AS INTEGER) AS threshold FROM (VALUES (10), (20), (25)) v(x)) t
WHERE h.device IS NOT NULL GROUP BY h.device, t.threshold"""
)


def seasonal_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-hours scored against the device's own weekday-and-hour baseline."""
    return series.seasonal_zscores(_hourly(spark, data_dir))


SEASONAL_ZSCORES_SQL = common.with_view(
    _HOURLY_CTE
    + """, cal AS (
    SELECT *, CAST(dayofweek(day_hour) AS INTEGER) AS dow, CAST(hour(day_hour) AS INTEGER) AS hour
    FROM hourly
)
SELECT c.device, c.day_hour, c.dow, c.hour, c.num_queries,
       CASE WHEN c.device IS NOT NULL
            THEN (c.num_queries - avg(o.num_queries))
                 / sqrt(greatest(var_pop(o.num_queries), avg(o.num_queries))) END AS zscore
FROM cal c
LEFT JOIN cal o ON o.device = c.device AND o.dow = c.dow AND o.hour = c.hour AND o.day_hour <> c.day_hour
GROUP BY c.device, c.day_hour, c.dow, c.hour, c.num_queries"""
)
