"""Jobs: domain cleaning and classes, per-domain profiles, sessions and cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import domains, enrich, inference, sessions
from dnsight.plans import common

# Device and date of the printer's retry storm, the case the per-domain
# drill-downs were built for.
STORM_DEVICE = "3D-Printer"
STORM_DATE = "2026-04-06"


def clean_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.clean_domains(common.logs(spark, data_dir))


def domain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.domain_categories(common.logs(spark, data_dir))


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.device_groups(common.devices(spark, data_dir))


def device_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.device_domains(common.view(spark, data_dir, dedupe=False))


def new_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.new_destinations(common.view(spark, data_dir))


def client_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.client_fingerprint(common.logs(spark, data_dir))


def unregistered_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.unregistered_clients(common.logs(spark, data_dir), common.devices(spark, data_dir))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    day = common.day_view(spark, data_dir, STORM_DATE)
    return domains.top_domains(day, STORM_DEVICE, STORM_DATE)


def _storm_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device's busiest raw domain on the storm date, as a one-row frame."""
    return top_domains(spark, data_dir).limit(1)


def domain_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of the printer's contact with its busiest domain of the storm day."""
    v = common.view(spark, data_dir)
    return domains.domain_span(v, STORM_DEVICE, _storm_domain(spark, data_dir))


def domain_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly contacts of the printer with its busiest domain on the storm day."""
    day = common.day_view(spark, data_dir, STORM_DATE)
    return domains.domain_hourly(day, STORM_DEVICE, _storm_domain(spark, data_dir), STORM_DATE)


def domain_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.domain_daily_counts(common.view(spark, data_dir), STORM_DEVICE)


def domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.domain_stats(common.view(spark, data_dir), STORM_DEVICE)


def rare_domain_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.rare_domain_bursts(common.view(spark, data_dir))


def retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.retry_sessions(common.view(spark, data_dir))


def query_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.query_cadence(common.view(spark, data_dir))


def dns_tunnel_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that may smuggle data out inside query names."""
    return domains.dns_tunnel_suspects(common.logs(spark, data_dir))


def heavy_hitter_domains(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return domains.heavy_hitter_domains(common.logs(spark, data_dir), k)


def device_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed category and family for client addresses without a labelled device row."""
    return inference.infer_device_types(common.logs(spark, data_dir), common.devices(spark, data_dir))


# Reference SQL (DuckDB) for the raw-domain summaries over the view.
DEVICE_DOMAINS_SQL = common.with_view("SELECT DISTINCT device, domain FROM vc")
TOP_DOMAINS_SQL = common.with_view(
    """SELECT domain, CAST(count(*) AS BIGINT) AS num_queries
FROM vc WHERE device = '3D-Printer' AND date = DATE '2026-04-06'
GROUP BY domain ORDER BY num_queries DESC, domain"""
)


def blocked_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the cleaned domains it was blocked from and their share of its blocks."""
    status = common.status(spark, data_dir)
    blocked = enrich.logs_with_result(common.logs(spark, data_dir), status, "blocked")
    return domains.blocked_domains(
        enrich.enriched_queries(blocked, status, common.devices(spark, data_dir))
    )


def device_domain_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and week, cleaned domains queried, new, kept, returning and dropped."""
    return domains.device_domain_churn(common.view(spark, data_dir, dedupe=False))


# Reference SQL (DuckDB) for the weekly churn; the cleaning rule is the same
# pattern as ``suffix_pattern()`` builds for the default local labels.
DEVICE_DOMAIN_CHURN_SQL = common.with_view(
    r""",
clean AS (
    SELECT DISTINCT device,
           regexp_replace(domain, '(?s)\.(lan|wlan0|\#)(\..*)?\z', '') AS clean_domain,
           CAST(date_trunc('week', date) AS DATE) AS week
    FROM vc WHERE device IS NOT NULL AND domain IS NOT NULL
),
marked AS (
    SELECT device, clean_domain, week,
           date_diff('day', lag(week) OVER w, week) AS since,
           date_diff('day', week, lead(week) OVER w) AS until
    FROM clean WINDOW w AS (PARTITION BY device, clean_domain ORDER BY week)
),
events AS (
    SELECT device, week, 1 AS on_, CAST(since IS NULL AS INT) AS new_,
           CAST(coalesce(since = 7, false) AS INT) AS kept_,
           CAST(coalesce(since > 7, false) AS INT) AS back_, 0 AS gone_
    FROM marked
    UNION ALL
    SELECT device, CAST(week + INTERVAL 7 DAY AS DATE), 0, 0, 0, 0, 1
    FROM marked
    WHERE (until IS NULL OR until > 7) AND week + INTERVAL 7 DAY <= DATE '2026-04-26'
)
SELECT device, week,
       CAST(sum(on_) AS BIGINT) AS domains,
       CAST(sum(new_) AS BIGINT) AS new_domains,
       CAST(sum(kept_) AS BIGINT) AS kept_domains,
       CAST(sum(back_) AS BIGINT) AS returning_domains,
       CAST(sum(gone_) AS BIGINT) AS dropped_domains
FROM events GROUP BY device, week"""
)
