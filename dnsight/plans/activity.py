"""Jobs: counts, weekly rhythm, slot drill-downs, outages and status splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import activity, enrich, series
from dnsight.plans import common


def enriched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.view(spark, data_dir, all_columns=True)


def category_query_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.category_query_count(common.logs(spark, data_dir), common.devices(spark, data_dir))


def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_list(common.view(spark, data_dir, dedupe=False))


def device_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_presence(common.view(spark, data_dir, dedupe=False))


def activity_by_dow_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_by_dow_hour(common.view(spark, data_dir))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_heatmap(activity.activity_by_dow_hour(common.view(spark, data_dir)))


def hour_band_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hour_band_comparison(common.view(spark, data_dir))


def slot_drilldown_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.slot_drilldown_daily(common.view(spark, data_dir))


def slot_drilldown_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.slot_drilldown_hourly(common.view(spark, data_dir))


def device_slot_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_slot_drilldown(common.view(spark, data_dir))


def device_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_hourly_profile(common.view(spark, data_dir))


def device_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_full_history(
        common.logs(spark, data_dir), common.status(spark, data_dir), common.devices(spark, data_dir)
    )


def busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.busy_hours(common.view(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_counts(common.view(spark, data_dir))


def blocked_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.blocked_share(common.view(spark, data_dir))


def outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.outage_hours(common.logs(spark, data_dir))


def reply_latency_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply-time median, 95th percentile and maximum per device-hour, with outage signs."""
    v = common.view(spark, data_dir, extra=("status", "reply_time"))
    return activity.reply_latency_hours(v)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the resolver did with all queries: volume per status code, in words."""
    return activity.status_breakdown(common.logs(spark, data_dir), common.status(spark, data_dir))


def recent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.recent_queries(common.logs(spark, data_dir))


# Reference SQL (DuckDB) for the view and the activity summaries.
ENRICHED_QUERIES_SQL = common.with_view("SELECT * FROM v")
CATEGORY_QUERY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT ON (id) id, client FROM dns_logs) l
JOIN network_devices d ON l.client = d.ip AND d.device_type = 'IoT'
"""
DEVICE_LIST_SQL = common.with_view("SELECT DISTINCT friendly_name FROM v")
DEVICE_PRESENCE_SQL = common.with_view(
    """SELECT client, friendly_name, min(date_time) AS first_query, max(date_time) AS last_query
FROM v GROUP BY client, friendly_name ORDER BY first_query, client"""
)
ACTIVITY_BY_DOW_HOUR_SQL = common.with_view(
    """SELECT CAST(count(*) AS BIGINT) AS count, hour, dow
FROM vc WHERE device IS NOT NULL AND device <> 'Smart Plug'
GROUP BY dow, hour ORDER BY dow, hour"""
)
DAILY_COUNTS_SQL = common.with_view(
    "SELECT device, date, CAST(count(*) AS BIGINT) AS num_queries FROM vc GROUP BY device, date"
)
BLOCKED_SHARE_SQL = common.with_view(
    """SELECT device, total_queries, blocked, permitted, error, not_applicable, unknown_status,
       100.0 * blocked / total_queries AS blocked_pct
FROM (
    SELECT device,
           CAST(count(*) AS BIGINT) AS total_queries,
           CAST(count(*) FILTER (WHERE query_result = 'blocked') AS BIGINT) AS blocked,
           CAST(count(*) FILTER (WHERE query_result = 'permitted') AS BIGINT) AS permitted,
           CAST(count(*) FILTER (WHERE query_result = 'error') AS BIGINT) AS error,
           CAST(count(*) FILTER (WHERE query_result = 'n/a') AS BIGINT) AS not_applicable,
           CAST(count(*) FILTER (WHERE query_result IS NULL) AS BIGINT) AS unknown_status
    FROM vc GROUP BY device
)"""
)
OUTAGE_HOURS_SQL = """
WITH l AS (
    SELECT DISTINCT ON (id) id, status, client,
           date_trunc('hour', CAST(timezone('America/Chicago', to_timestamp("timestamp")) AS TIMESTAMP)) AS day_hour
    FROM dns_logs
),
h AS (
    SELECT day_hour,
           CAST(count(*) FILTER (WHERE status IN (15, 17)) AS BIGINT) AS outage_queries,
           CAST(count(*) AS BIGINT) AS total_queries,
           CAST(count(DISTINCT client) FILTER (WHERE status IN (15, 17)) AS BIGINT) AS clients
    FROM l GROUP BY day_hour
)
SELECT day_hour, outage_queries, total_queries, clients,
       CAST(outage_queries AS DOUBLE) / total_queries AS share
FROM h WHERE outage_queries > 0
"""
BUSY_HOURS_SQL = common.with_view(
    """SELECT device, date AS day, hour, CAST(count(*) AS BIGINT) AS num_queries
FROM vc WHERE device IN ('Garage Door Opener', 'Blink Camera', 'Oven')
GROUP BY device, date, hour HAVING count(*) > 10 ORDER BY device, day, hour"""
)
ACTIVITY_HEATMAP_SQL = common.with_view(
    """, c AS (
    SELECT CAST(count(*) AS BIGINT) AS n, hour, dow
    FROM vc WHERE device IS NOT NULL AND device <> 'Smart Plug' GROUP BY dow, hour
)
SELECT hour,
       max(n) FILTER (WHERE dow = 0) AS Sunday, max(n) FILTER (WHERE dow = 1) AS Monday,
       max(n) FILTER (WHERE dow = 2) AS Tuesday, max(n) FILTER (WHERE dow = 3) AS Wednesday,
       max(n) FILTER (WHERE dow = 4) AS Thursday, max(n) FILTER (WHERE dow = 5) AS Friday,
       max(n) FILTER (WHERE dow = 6) AS Saturday
FROM c GROUP BY hour ORDER BY hour"""
)
HOUR_BAND_COMPARISON_SQL = common.with_view(
    """SELECT date,
       CAST(count(*) FILTER (WHERE hour BETWEEN 7 AND 9) AS BIGINT) AS pre_spike,
       CAST(count(*) FILTER (WHERE hour BETWEEN 10 AND 12) AS BIGINT) AS spike,
       CAST(count(*) FILTER (WHERE hour BETWEEN 13 AND 15) AS BIGINT) AS after_spike
FROM vc
WHERE device IS NOT NULL AND device <> 'Smart Plug' AND dow = 0 AND hour BETWEEN 7 AND 15
GROUP BY date"""
)
SLOT_DRILLDOWN_DAILY_SQL = common.with_view(
    """SELECT device, date, CAST(count(*) AS BIGINT) AS num_queries
FROM vc WHERE dow = 1 AND hour = 7 GROUP BY device, date ORDER BY date, device"""
)
SLOT_DRILLDOWN_HOURLY_SQL = common.with_view(
    """SELECT device, date, hour, CAST(count(*) AS BIGINT) AS num_queries
FROM vc WHERE dow = 1 AND hour BETWEEN 16 AND 19
GROUP BY device, date, hour ORDER BY device, date, hour"""
)
DEVICE_SLOT_DRILLDOWN_SQL = common.with_view(
    """SELECT device, date, hour, CAST(count(*) AS BIGINT) AS num_queries
FROM vc WHERE device = '3D-Printer' AND dow = 1 AND hour BETWEEN 16 AND 19
GROUP BY device, date, hour ORDER BY date, hour"""
)
DEVICE_HOURLY_PROFILE_SQL = common.with_view(
    """SELECT date AS day, hour, CAST(count(*) AS BIGINT) AS num_count
FROM vc WHERE device = 'Smart Plug' GROUP BY date, hour ORDER BY day, hour"""
)
DEVICE_FULL_HISTORY_SQL = """
WITH l AS (
    SELECT DISTINCT ON (id) id, status, client,
           CAST(timezone('America/Chicago', to_timestamp("timestamp")) AS TIMESTAMP) AS t
    FROM dns_logs
)
SELECT CAST(l.t AS DATE) AS date, CAST(hour(l.t) AS INTEGER) AS hour,
       CAST(dayofweek(l.t) AS INTEGER) AS dow, CAST(count(*) AS BIGINT) AS query_count
FROM l
JOIN network_devices d ON l.client = d.ip AND d.friendly_name = 'Smart Plug'
WHERE l.status IN (SELECT status_id FROM status_codes)
GROUP BY 1, 2, 3 ORDER BY date, hour
"""
RECENT_QUERIES_SQL = """
SELECT DISTINCT ON (id) * FROM dns_logs
WHERE "timestamp" BETWEEN 1777179600 - 2 * 86400 AND 1777179600
"""
REPLY_LATENCY_HOURS_SQL = """
WITH logs1 AS (SELECT DISTINCT ON (id) * FROM dns_logs),
vr AS (
    SELECT * FROM (
        SELECT d.friendly_name AS device,
               CAST(timezone('America/Chicago', to_timestamp(l."timestamp")) AS TIMESTAMP) AS date_time,
               l.status, CAST(l.reply_time AS DOUBLE) AS t
        FROM logs1 l
        JOIN network_devices d ON l.client = d.ip AND d.device_type = 'IoT'
    ) WHERE date_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-26 00:00:00'
)
SELECT device, date_trunc('hour', date_time) AS day_hour,
       CAST(count(*) AS BIGINT) AS queries,
       CAST(count(t) AS BIGINT) AS answered,
       quantile_disc(t, 0.5) AS median_reply_sec,
       quantile_disc(t, 0.95) AS p95_reply_sec,
       max(t) AS max_reply_sec,
       CAST(count(*) FILTER (WHERE status IN (15, 17)) AS BIGINT) AS outage_queries
FROM vr GROUP BY device, date_trunc('hour', date_time)
"""
