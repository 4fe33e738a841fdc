"""Jobs that load, reshape, audit and export the stored tables.

Every job that writes takes an output folder; by default it gets a fresh
folder under the shared checkpoint location, never the folder it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.operators import activity, registry, series
from dnsight.plans import common
from dnsight.sources import writers
from dnsight.sources.tables import run_dir, table_path
from dnsight.streaming import jobs
from dnsight.streaming.logstore import append_log_batch, compact_store, create_store, ingest_logs, read_store, store_files


def ingest_dns_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log exports, read as a stream, into a date-partitioned table, each id once."""
    out_dir = out_dir or run_dir(spark, "ingest_dns_logs")
    return ingest_logs(
        spark, table_path(data_dir, "dns_logs"), f"{out_dir}/logs", f"{out_dir}/_progress"
    )


def write_partitioned_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logs partitioned by UTC date, client-ordered inside each file; read back."""
    out_dir = out_dir or run_dir(spark, "write_partitioned_logs")
    path = f"{out_dir}/logs"
    writers.write_partitioned_logs(common.logs(spark, data_dir), path)
    return writers.read_partitioned_logs(spark, path)


def client_history(
    spark: SparkSession, data_dir: str, client: str = "10.0.0.20", out_dir: str | None = None
) -> DataFrame:
    """Everything one address ever asked, from the partitioned log, without reading all of it."""
    return writers.client_history(write_partitioned_logs(spark, data_dir, out_dir), client)


def compact_log_store(
    spark: SparkSession, data_dir: str, loads: int = 4, target_bytes: int = 128 << 20, out_dir: str | None = None
) -> DataFrame:
    """Load the exports in several batches, then merge the files that this leaves for each date.

    Returns each date's rows, and the files that a reader opens for it before and after.
    """
    store = f"{out_dir or run_dir(spark, 'compact_log_store')}/logs"
    logs = common.logs(spark, data_dir)
    create_store(spark, store)
    for load in range(loads):
        append_log_batch(spark, store, logs.where(F.pmod(F.xxhash64("id"), F.lit(loads)) == load))
    before = store_files(spark, store).withColumnRenamed("files", "files_before")
    compact_store(spark, store, target_bytes)
    after = store_files(spark, store).withColumnRenamed("files", "files_after")
    rows = read_store(spark, store).groupBy("log_date").agg(F.count(F.lit(1)).alias("num_rows"))
    return rows.join(before, "log_date").join(after, "log_date")


def upsert_network_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge device sightings into the register and write the new snapshot; read back."""
    out_dir = out_dir or run_dir(spark, "upsert_network_devices")
    summary = registry.observation_summary(common.table(spark, data_dir, "device_observations"))
    merged = registry.upsert_devices(common.devices(spark, data_dir), summary)
    return common.write_read(merged, f"{out_dir}/network_devices")


def stream_device_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the register current from sightings read as a stream; the latest snapshot."""
    out_dir = out_dir or run_dir(spark, "stream_device_upsert")
    return jobs.stream_device_upsert(
        spark, common.devices(spark, data_dir), table_path(data_dir, "device_observations"), out_dir
    )


def label_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.label_devices(
        common.devices(spark, data_dir), common.table(spark, data_dir, "device_labels")
    )


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.classify_devices(
        common.devices(spark, data_dir), common.table(spark, data_dir, "device_classes")
    )


def build_device_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The finished register: sightings merged in, then labels and categories applied; read back."""
    out_dir = out_dir or run_dir(spark, "build_device_register")
    merged = upsert_network_devices(spark, data_dir, f"{out_dir}/merged")
    labelled = registry.label_devices(merged, common.table(spark, data_dir, "device_labels"))
    classed = registry.classify_devices(labelled, common.table(spark, data_dir, "device_classes"))
    return registry.check_register(common.write_read(classed, f"{out_dir}/network_devices"))


def nightly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the exports, refresh the register, and report each device's days from the stored log."""
    out_dir = out_dir or run_dir(spark, "nightly_report")
    ingest_dns_logs(spark, data_dir, out_dir)
    devices = build_device_register(spark, data_dir, f"{out_dir}/register")
    status, store = common.status(spark, data_dir), f"{out_dir}/logs"
    window = common.stored_view(spark, store, status, devices)
    all_time = common.stored_view(spark, store, status, devices, start=None, end=None)
    flagged = series.anomalous_hours(series.with_zscore(series.hourly_counts(window)))
    return activity.daily_report(window, all_time, flagged)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.audit_constraints(
        common.logs(spark, data_dir), common.status(spark, data_dir), common.devices(spark, data_dir)
    )


def quarantine_invalid_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store accepted rows (each id once) and quarantine rejected rows with a reason.

    Returns the quarantine table as read back; the accepted rows sit in
    ``<out_dir>/logs``.
    """
    out_dir = out_dir or run_dir(spark, "quarantine_invalid_logs")
    accepted, rejected = registry.quarantine_split(
        common.logs(spark, data_dir), common.status(spark, data_dir)
    )
    create_store(spark, f"{out_dir}/logs", accepted)
    return common.write_read(rejected, f"{out_dir}/quarantine")


def export_dashboard_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly series, flagged hours and the enriched view as CSV; the series read back."""
    out_dir = out_dir or run_dir(spark, "export_dashboard_tables")
    view = common.write_read(common.view(spark, data_dir, all_columns=True), f"{out_dir}/_view")
    hourly = series.hourly_counts(view)
    flagged = series.anomalous_hours(series.with_zscore(hourly))
    writers.write_csv(hourly, f"{out_dir}/hourly_series")
    writers.write_csv(flagged, f"{out_dir}/flagged_hours")
    writers.write_csv(view, f"{out_dir}/enriched_queries")
    return writers.read_csv_text(spark, f"{out_dir}/hourly_series", hourly.schema)


def _log_tables(spark: SparkSession, data_dir: str, job: str, series_names, out_dir) -> jobs.LogTables:
    out_dir = out_dir or run_dir(spark, job)
    return jobs.stream_log_tables(
        spark,
        table_path(data_dir, "dns_logs"),
        out_dir,
        common.status(spark, data_dir),
        common.devices(spark, data_dir),
        series=series_names,
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _log_tables(spark, data_dir, "stream_hourly_counts", ("hourly",), out_dir).hourly_counts()


def stream_spike_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Device-hours that stood out from what the device had done before, as of the last export."""
    return _log_tables(spark, data_dir, "stream_spike_alerts", ("alerts",), out_dir).spike_alerts()


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    return _log_tables(spark, data_dir, "stream_retry_sessions", ("sessions",), out_dir).retry_sessions()


def stream_outage_hours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _log_tables(spark, data_dir, "stream_outage_hours", ("outage",), out_dir).outage_hours()
