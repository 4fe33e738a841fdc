"""Jobs: fixed intervals, lasting levels of volume, and the cases that all findings make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import cases, domains, rhythm, series, statistics
from dnsight.plans import common
from dnsight.sources.tables import run_dir


def periodic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and dates with queries at a fixed interval, such as every five seconds."""
    return rhythm.periodic_traffic(common.view(spark, data_dir, dedupe=False))


def volume_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each device's daily volume moved from one lasting level to the next."""
    return rhythm.volume_levels(statistics.named_daily(common.view(spark, data_dir, start=None, end=None)))


def investigation_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything suspicious about each device, gathered into cases; the view is written once."""
    out_dir = out_dir or run_dir(spark, "investigation_cases")
    view = common.write_read(common.view(spark, data_dir, all_columns=True), f"{out_dir}/view")
    return cases.investigation_cases(
        view, series.anomaly_incidents(view), domains.rare_domain_bursts(view), volume_levels(spark, data_dir),
        first_date="2026-03-01", last_date="2026-04-25",
    )


# Reference SQL (DuckDB): every two active seconds of a day within ten minutes of each other.
PERIODIC_TRAFFIC_SQL = common.with_view(
    """,
s AS (SELECT DISTINCT device, date, CAST(epoch(date_trunc('second', date_time)) AS BIGINT) AS t FROM vc WHERE device IS NOT NULL),
days AS (SELECT device, date, count(*) AS n FROM s GROUP BY ALL HAVING count(*) >= 100),
again AS (
    SELECT a.device, a.date, a.t - b.t AS k, count(*) AS c
    FROM s a JOIN s b ON a.device = b.device AND a.date = b.date AND a.t - b.t BETWEEN 1 AND 600 GROUP BY ALL
),
strengths AS (
    SELECT d.device, d.date, n, p.k, (coalesce(x.c, 0) - coalesce(y.c, 0)) / n AS strength
    FROM days d CROSS JOIN (SELECT unnest(range(2, 601)) AS k) AS p
    LEFT JOIN again x ON x.device = d.device AND x.date = d.date AND x.k = p.k
    LEFT JOIN again y ON y.device = d.device AND y.date = d.date AND y.k = p.k // 2
)
SELECT device, date, n AS active_seconds, max(strength) AS peak_strength,
       min(k) FILTER (strength >= 0.3 - 1e-9) AS period_sec
FROM strengths GROUP BY device, date, n"""
)
