"""Shared loading for the ready jobs over a data folder.

A data folder holds one Parquet table per name (``dns_logs.parquet``,
``status_codes.parquet``, ...). Jobs read them with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.operators.enrich import STUDY_END, STUDY_START, enriched_queries
from dnsight.sources.tables import load
from dnsight.streaming.logstore import DATE, read_store


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dns_logs")


def status(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "status_codes")


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "network_devices")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def view(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The enriched view over a data folder; keyword arguments override its defaults."""
    return enriched_queries(
        logs(spark, data_dir), status(spark, data_dir), devices(spark, data_dir), **kwargs
    )


def day_view(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    """The view of one local date; the scan skips the other days."""
    return view(spark, data_dir, start=f"{date} 00:00:00", end=f"{date} 23:59:59")


def stored_view(
    spark: SparkSession,
    store: str,
    status: DataFrame,
    devices: DataFrame,
    start: str | None = STUDY_START,
    end: str | None = STUDY_END,
    **kwargs,
) -> DataFrame:
    """The enriched view over a stored log table (``dnsight.streaming.logstore``).

    The store holds each query id once and is partitioned by UTC date, so
    only the partitions of the window are read and no row is shuffled by id.
    """
    rows = read_store(spark, store)
    first, last = tu.epoch_bounds(start, end)
    if first is not None:
        rows = rows.where(F.col(DATE) >= tu.utc_date(F.lit(first)))
    if last is not None:
        rows = rows.where(F.col(DATE) <= tu.utc_date(F.lit(last)))
    return enriched_queries(rows, status, devices, start=start, end=end, dedupe=False, **kwargs)


def write_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, cutting the lineage."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the enriched view, written as CTEs that the per-query SQL builds on.
# ``v`` is the view; ``vc`` adds device, date, hour and dow.
VIEW_CTES_SQL = """
logs1 AS (SELECT DISTINCT ON (id) * FROM dns_logs),
status1 AS (SELECT DISTINCT ON (status_id) status_id, result FROM status_codes),
v AS (
    SELECT * FROM (
        SELECT l.id,
               CAST(timezone('America/Chicago', to_timestamp(l."timestamp")) AS TIMESTAMP) AS date_time,
               l.type, s.result AS query_result, l.domain, l.client,
               d.hwaddr, d.name, d.friendly_name, d.device_type
        FROM logs1 l
        JOIN network_devices d ON l.client = d.ip AND d.device_type = 'IoT'
        LEFT JOIN status1 s ON l.status = s.status_id
    ) WHERE date_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-26 00:00:00'
),
vc AS (
    SELECT *, friendly_name AS device, CAST(date_time AS DATE) AS date,
           CAST(hour(date_time) AS INTEGER) AS hour, CAST(dayofweek(date_time) AS INTEGER) AS dow
    FROM v
)"""


def with_view(body: str) -> str:
    """Reference SQL: ``body`` run after the enriched-view CTEs."""
    return f"WITH {VIEW_CTES_SQL}\n{body}"
