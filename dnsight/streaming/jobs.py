"""Streaming jobs: log ingestion with derived series, and device-register upkeep.

Each job reads its input folder as a stream, processes everything that
is there now in micro-batches (``availableNow``) and stops; run it again
later and it resumes from the progress kept under ``<out_dir>/_progress``.
All tables live under ``out_dir``, which must be reachable by every
executor (the shared checkpoint folder, for instance).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsight.operators import registry
from dnsight.operators.series import spike_alerts
from dnsight.sources import committed
from dnsight.sources.schemas import DEVICE_OBSERVATIONS, NETWORK_DEVICES
from dnsight.streaming import derived
from dnsight.streaming.logstore import (
    create_store,
    file_stream,
    ingest_logs,
    read_store,
    run_until_caught_up,
)

SERIES = ("hourly", "outage", "sessions", "alerts")


@dataclass
class LogTables:
    """Readers of the tables a log stream keeps; each call folds the latest increments."""

    spark: SparkSession
    out_dir: str
    series: dict[str, derived.Series]
    alerts: T.StructType | None

    def logs(self) -> DataFrame:
        return read_store(self.spark, f"{self.out_dir}/logs")

    def hourly_counts(self) -> DataFrame:
        return self.series["hourly"].read(self.spark)

    def spike_alerts(self) -> DataFrame:
        return committed.read_parts(self.spark, f"{self.out_dir}/alerts", self.alerts)

    def outage_hours(self) -> DataFrame:
        return derived.outage_hours(*(self.series[name].read(self.spark) for name in ("hour_totals", "outage_clients")))

    def retry_sessions(self, gap_seconds: int = 300) -> DataFrame:
        return derived.retry_sessions(self.series["segments"].read(self.spark), gap_seconds)


def stream_log_tables(
    spark: SparkSession,
    source: str,
    out_dir: str,
    status: DataFrame | None = None,
    devices: DataFrame | None = None,
    series: tuple[str, ...] = SERIES,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    gap_seconds: int = 300,
) -> LogTables:
    """Ingest log exports from ``source`` and keep the chosen series current.

    ``status`` and ``devices`` are static tables used by the hourly series
    and the sessions (both over the enriched IoT view).
    """
    unknown = set(series) - set(SERIES)
    if unknown:
        raise ValueError(f"unknown series: {sorted(unknown)}")
    if "alerts" in series:  # they are worked out from the hourly series
        series = (*series, "hourly")
    if ({"hourly", "sessions"} & set(series)) and (status is None or devices is None):
        raise ValueError("the hourly series and sessions need the status and device tables")
    store = f"{out_dir}/logs"
    create_store(spark, store)
    empty = read_store(spark, store).where(F.lit(False))
    tables: dict[str, derived.Series] = {}
    alerts = None

    def keep(name: str, template: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        tables[name] = derived.Series(f"{out_dir}/{name}", template.schema, fold)

    if "hourly" in series:
        hours = derived.hourly_increment(empty, status, devices)
        keep("hourly", hours, derived.summed(("device", "day_hour"), "num_queries"))
    if "alerts" in series:
        alerts = spike_alerts(hours).schema
    if "outage" in series:
        totals, outage = derived.outage_increments(empty)
        keep("hour_totals", totals, derived.summed(("day_hour",), "total_queries"))
        keep("outage_clients", outage, derived.summed(("day_hour", "client"), "outage_queries"))
    if "sessions" in series:
        template = derived.session_segment_increment(
            spark, store, empty, [], 0, status, devices, gap_seconds
        )
        keep("segments", template, derived.latest_cells)

    def after_batch(new_rows: DataFrame, batch_id: int, dates: list) -> None:
        if "hourly" in series:
            tables["hourly"].add(derived.hourly_increment(new_rows, status, devices), batch_id)
        if "alerts" in series:
            # A late row can add, change or undo alerts of all later hours, so each
            # batch writes them anew from the series, which has a row per device-hour.
            committed.replace_rows(spike_alerts(tables["hourly"].read(spark)), f"{out_dir}/alerts", batch_id)
        if "outage" in series:
            totals, outage = derived.outage_increments(new_rows)
            tables["hour_totals"].add(totals, batch_id)
            tables["outage_clients"].add(outage, batch_id)
        if "sessions" in series:
            seg = derived.session_segment_increment(
                spark, store, new_rows, dates, batch_id, status, devices, gap_seconds
            )
            tables["segments"].add(seg, batch_id)

    ingest_logs(
        spark,
        source,
        store,
        f"{out_dir}/_progress",
        fmt=fmt,
        max_files_per_trigger=max_files_per_trigger,
        after_batch=after_batch if series else None,
    )
    return LogTables(spark, out_dir, tables, alerts)


def stream_device_upsert(
    spark: SparkSession,
    devices: DataFrame,
    source: str,
    out_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the device register current from sightings read as a stream.

    Each batch folds its sightings into the running observation summary
    (one row per (hwaddr, ip) pair; every field merges associatively, so
    late or repeated sightings change nothing) and writes a new register
    snapshot: the starting register merged with the summary. Both replace
    their predecessors in one step, and a batch that runs again finds the
    step that it had reached. Returns the latest snapshot.
    """
    summaries, snapshots = f"{out_dir}/summaries", f"{out_dir}/snapshots"
    schema = registry.observation_summary(spark.createDataFrame([], DEVICE_OBSERVATIONS)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = int(batch_id) + 1
        before = committed.read_parts(spark, summaries, schema)
        total = registry.merge_summaries(before, registry.observation_summary(batch))
        committed.replace_rows(total, summaries, version)
        snapshot = registry.upsert_devices(devices, committed.read_parts(spark, summaries, schema))
        committed.replace_rows(snapshot.select(*NETWORK_DEVICES.fieldNames()), snapshots, version)

    sightings = file_stream(spark, DEVICE_OBSERVATIONS, source, fmt, max_files_per_trigger)
    run_until_caught_up(sightings, handle, f"{out_dir}/_progress")
    if not committed.exists(spark, snapshots):
        return devices
    return committed.read_parts(spark, snapshots, NETWORK_DEVICES)
