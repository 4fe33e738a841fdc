"""The enriched query view every analysis starts from.

One row per (log row, matching device row): the log's local wall-clock
time, its status result and the device's columns, limited to one device
category and a local time window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu

STUDY_START = "2026-03-01 00:00:00"
STUDY_END = "2026-04-26 00:00:00"
DEFAULT_CATEGORY = "IoT"

VIEW_COLUMNS = (
    "id",
    "date_time",
    "type",
    "query_result",
    "domain",
    "client",
    "hwaddr",
    "name",
    "friendly_name",
    "device_type",
)


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per query id. Replayed exports repeat rows identically, so any copy will do."""
    return logs.dropDuplicates(["id"])


def epoch_prefilter(logs: DataFrame, start: str | None, end: str | None, tz: str = tu.DEFAULT_ZONE) -> DataFrame:
    """Epoch bounds around a local window; they reach the Parquet scan."""
    lo, hi = tu.epoch_bounds(start, end, tz)
    if lo is not None:
        logs = logs.where(F.col("timestamp") >= F.lit(lo))
    if hi is not None:
        logs = logs.where(F.col("timestamp") <= F.lit(hi))
    return logs


def status_lookup(status: DataFrame) -> DataFrame:
    # The status table is a fixed code list (18 codes), so broadcasting it is safe.
    return F.broadcast(
        status.select(F.col("status_id"), F.col("result").alias("query_result")).dropDuplicates(
            ["status_id"]
        )
    )


def enriched_queries(
    logs: DataFrame,
    status: DataFrame,
    devices: DataFrame,
    tz: str = tu.DEFAULT_ZONE,
    start: str | None = STUDY_START,
    end: str | None = STUDY_END,
    category: str | None = DEFAULT_CATEGORY,
    dedupe: bool = True,
    extra: Sequence[str] = (),
    all_columns: bool = False,
) -> DataFrame:
    """Logs in local time joined to their status result and device rows.

    Rows sharing a query id count once (set ``dedupe=False`` for a store
    that already holds each id once). Each log row pairs with every device
    row whose ``ip`` equals its ``client``; unmatched rows drop, and a
    shared address gives one row per device row. ``start`` and ``end`` are
    inclusive local wall-clock bounds; ``None`` leaves that side open.
    ``extra`` names further log columns to carry after the view's own. Set
    ``all_columns`` if the result is written or read in full: repeats are then
    told by whole rows, which needs no sorting, but every column is shuffled.
    """
    base = ("id", "timestamp", "type", "status", "domain", "client")
    lg = epoch_prefilter(logs, start, end, tz).select(*base, *[c for c in extra if c not in base])
    dev = devices.select("ip", "hwaddr", "name", "friendly_name", "device_type")
    if category is not None:
        dev = dev.where(F.col("device_type") == F.lit(category))
    st = status_lookup(status)
    # The device side is left to the planner: it is broadcast when its size
    # is under the broadcast threshold and shuffled otherwise.
    joined = lg.join(dev, lg["client"] == dev["ip"], "inner")
    if dedupe and all_columns:
        joined = joined.distinct()
    elif dedupe:
        # Repeated ids are identical rows, so they meet the same device rows;
        # dropping them after the device filter shuffles only matching rows.
        # (hwaddr, ip) is unique in the register and ip is fixed by client.
        # Time and device name are keys so that filters on them apply first.
        joined = joined.dropDuplicates(["id", "hwaddr", "timestamp", "friendly_name"])
    joined = joined.join(st, joined["status"] == st["status_id"], "left")
    out = joined.select(
        "id",
        tu.local_time(F.col("timestamp"), tz).alias("date_time"),
        "type",
        "query_result",
        "domain",
        "client",
        "hwaddr",
        "name",
        "friendly_name",
        "device_type",
        *[c for c in extra if c not in VIEW_COLUMNS],
    )
    # Other bounds were exact at the scan.
    if start is not None and tu.epoch_second(start, tz) is None:
        out = out.where(F.col("date_time") >= tu.ntz_literal(start))
    if end is not None and tu.epoch_second(end, tz) is None:
        out = out.where(F.col("date_time") <= tu.ntz_literal(end))
    return out


def with_calendar(v: DataFrame) -> DataFrame:
    """Add ``device`` (the friendly name), local ``date``, ``hour`` and ``dow`` (Sunday 0)."""
    return v.withColumns(
        {
            "device": F.col("friendly_name"),
            "date": tu.local_date("date_time"),
            "hour": F.hour("date_time"),
            "dow": tu.day_of_week("date_time"),
        }
    )


def exclude_devices(df: DataFrame, exclude, col: str = "device") -> DataFrame:
    """Drop listed devices; a non-empty list also drops the NULL device."""
    exclude = tuple(exclude or ())
    if not exclude:
        return df
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(exclude)))


def category_query_count(
    logs: DataFrame, devices: DataFrame, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """All-time count of (log row, device row) pairs for devices of one category."""
    dev = devices.where(F.col("device_type") == F.lit(category)).select(
        F.col("id").alias("_device_row"), "ip"
    )
    # Joining first leaves only the category's rows to compare by id.
    pairs = logs.join(dev, logs["client"] == dev["ip"]).select(logs["id"], "_device_row").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("count"))


def logs_with_result(logs: DataFrame, status: DataFrame, result: str) -> DataFrame:
    """The log rows whose status code means ``result``, such as ``blocked``."""
    codes = status_lookup(status).where(F.col("query_result") == F.lit(result))
    return logs.join(codes, logs["status"] == codes["status_id"], "left_semi")
