"""Activity breakdowns over the enriched view: weekly rhythm, slots, drill-downs.

Inputs are the enriched view ``v``; ``device`` is the friendly name.
Every breakdown is one grouped aggregate, so a heavy device costs only
map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import clean_domain
from dnsight.operators.enrich import distinct_logs, exclude_devices, status_lookup, with_calendar

DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

def _count() -> Column:
    return F.count(F.lit(1))


def device_list(v: DataFrame) -> DataFrame:
    """Distinct friendly names with traffic; NULL is one row."""
    return v.select("friendly_name").distinct()


def device_presence(v: DataFrame) -> DataFrame:
    """First and last query per (client, friendly name), earliest first."""
    return (
        v.groupBy("client", "friendly_name")
        .agg(F.min("date_time").alias("first_query"), F.max("date_time").alias("last_query"))
        .orderBy("first_query", F.asc_nulls_last("client"), F.asc_nulls_last("friendly_name"))
    )


def activity_by_dow_hour(v: DataFrame, exclude: Sequence[str] = ("Smart Plug",)) -> DataFrame:
    """Queries per weekday (Sunday 0) and local hour, without excluded devices."""
    c = exclude_devices(with_calendar(v), exclude)
    return (
        c.groupBy("dow", "hour")
        .agg(_count().alias("count"))
        .select("count", "hour", "dow")
        .orderBy("dow", "hour")
    )


def activity_heatmap(by_dow_hour: DataFrame) -> DataFrame:
    """Hour by weekday matrix of ``activity_by_dow_hour``; empty cells are NULL."""
    wide = by_dow_hour.groupBy("hour").pivot("dow", list(range(7))).agg(F.sum("count"))
    return wide.select(
        "hour", *[F.col(str(i)).cast("long").alias(name) for i, name in enumerate(DAY_NAMES)]
    ).orderBy("hour")


def hour_band_comparison(
    v: DataFrame,
    dow: int = 0,
    bands: Sequence[tuple[int, int]] = ((7, 9), (10, 12), (13, 15)),
    labels: Sequence[str] = ("pre_spike", "spike", "after_spike"),
    exclude: Sequence[str] = ("Smart Plug",),
) -> DataFrame:
    """Per date of one weekday, counts in inclusive local hour bands (0 when empty)."""
    lo = min(b[0] for b in bands)
    hi = max(b[1] for b in bands)
    c = exclude_devices(with_calendar(v), exclude)
    c = c.where((F.col("dow") == F.lit(dow)) & F.col("hour").between(lo, hi))
    return c.groupBy("date").agg(
        *[
            F.count_if(F.col("hour").between(a, b)).alias(name)
            for (a, b), name in zip(bands, labels)
        ]
    )


def slot_drilldown_daily(v: DataFrame, dow: int = 1, hour: int = 7) -> DataFrame:
    """Who was active in one weekday-hour slot, date by date."""
    c = with_calendar(v).where((F.col("dow") == F.lit(dow)) & (F.col("hour") == F.lit(hour)))
    return (
        c.groupBy("device", "date")
        .agg(_count().alias("num_queries"))
        .orderBy("date", F.asc_nulls_last("device"))
    )


def slot_drilldown_hourly(v: DataFrame, dow: int = 1, hours: tuple[int, int] = (16, 19)) -> DataFrame:
    """Per device, date and hour, traffic within an hour range of one weekday."""
    c = with_calendar(v).where((F.col("dow") == F.lit(dow)) & F.col("hour").between(*hours))
    return (
        c.groupBy("device", "date", "hour")
        .agg(_count().alias("num_queries"))
        .orderBy(F.asc_nulls_last("device"), "date", "hour")
    )


def device_slot_drilldown(
    v: DataFrame, device: str = "3D-Printer", dow: int = 1, hours: tuple[int, int] = (16, 19)
) -> DataFrame:
    """``slot_drilldown_hourly`` for one device."""
    one = v.where(F.col("friendly_name") == F.lit(device))
    return slot_drilldown_hourly(one, dow, hours).orderBy("date", "hour")


def device_hourly_profile(v: DataFrame, device: str = "Smart Plug") -> DataFrame:
    """One device's counts per local date and hour, in time order."""
    c = with_calendar(v.where(F.col("friendly_name") == F.lit(device)))
    return (
        c.groupBy(F.col("date").alias("day"), "hour")
        .agg(_count().alias("num_count"))
        .orderBy("day", "hour")
    )


def device_full_history(
    logs: DataFrame,
    status: DataFrame,
    devices: DataFrame,
    device: str = "Smart Plug",
    tz: str = tu.DEFAULT_ZONE,
) -> DataFrame:
    """One device's hourly counts over all time and any category; unknown status drops."""
    dev = devices.where(F.col("friendly_name") == F.lit(device)).select(
        F.col("id").alias("_device_row"), "ip"
    )
    lg = logs.select("id", "timestamp", "status", "client")
    # Joining first keeps only the device's rows before the de-duplication shuffle.
    pairs = lg.join(dev, lg["client"] == dev["ip"], "inner").dropDuplicates(["id", "_device_row"])
    st = status_lookup(status)
    pairs = pairs.join(st, pairs["status"] == st["status_id"], "inner")
    t = tu.local_time(F.col("timestamp"), tz)
    return (
        pairs.select(
            tu.local_date(t).alias("date"), F.hour(t).alias("hour"), tu.day_of_week(t).alias("dow")
        )
        .groupBy("date", "hour", "dow")
        .agg(_count().alias("query_count"))
        .orderBy("date", "hour")
    )


def busy_hours(
    v: DataFrame,
    devices: Sequence[str] = ("Garage Door Opener", "Blink Camera", "Oven"),
    threshold: int = 10,
) -> DataFrame:
    """Device-hours of chosen devices with strictly more than ``threshold`` queries."""
    c = with_calendar(v.where(F.col("friendly_name").isin(list(devices))))
    return (
        c.groupBy("device", F.col("date").alias("day"), "hour")
        .agg(_count().alias("num_queries"))
        .where(F.col("num_queries") > F.lit(threshold))
        .orderBy("device", "day", "hour")
    )


def blocked_share(v: DataFrame) -> DataFrame:
    """Per device, how queries split across blocked, permitted, error, n/a and unknown results."""
    r = F.col("query_result")
    g = v.groupBy(F.col("friendly_name").alias("device")).agg(
        _count().alias("total_queries"),
        F.count_if(r == "blocked").alias("blocked"),
        F.count_if(r == "permitted").alias("permitted"),
        F.count_if(r == "error").alias("error"),
        F.count_if(r == "n/a").alias("not_applicable"),
        F.count_if(r.isNull()).alias("unknown_status"),
    )
    return g.withColumn("blocked_pct", F.lit(100.0) * F.col("blocked") / F.col("total_queries"))


def outage_hours(
    logs: DataFrame, codes: Sequence[int] = (15, 17), tz: str = tu.DEFAULT_ZONE
) -> DataFrame:
    """Local clock hours holding outage-sign statuses, with the traffic they touched."""
    lg = distinct_logs(logs.select("id", "timestamp", "status", "client"))
    outage = F.col("status").isin(list(codes))
    g = (
        lg.withColumn("day_hour", tu.hour_start(tu.local_time(F.col("timestamp"), tz)))
        .groupBy("day_hour")
        .agg(
            F.count_if(outage).alias("outage_queries"),
            _count().alias("total_queries"),
            F.count_distinct(F.when(outage, F.col("client"))).alias("clients"),
        )
        .where(F.col("outage_queries") > 0)
    )
    return g.withColumn("share", F.col("outage_queries") / F.col("total_queries"))


def recent_queries(logs: DataFrame, as_of: int = 1777179600, days: int = 2) -> DataFrame:
    """Log rows with ``as_of - days*86400 <= timestamp <= as_of``, each id once."""
    lo = int(as_of) - int(days) * 86400
    kept = logs.where(F.col("timestamp").between(lo, int(as_of)))
    return distinct_logs(kept)


def reply_latency_hours(
    v: DataFrame, codes: Sequence[int] = (15, 17), accuracy: int = 1000
) -> DataFrame:
    """Per device and local clock hour: reply times of answered queries beside outage signs.

    ``v`` is the view carrying ``status`` and ``reply_time``. A query is
    answered when the resolver recorded a reply time. The median and 95th
    percentile are reply times of answered queries whose rank is off by at
    most one in ``accuracy``: nearly every reply time is distinct, and a
    sketch of bounded size stands in for a busy hour's values. An hour with
    none answered keeps its row with NULL times, so outage hours stay visible.
    """
    t = F.col("reply_time").cast("double")
    g = v.groupBy(
        F.col("friendly_name").alias("device"), tu.hour_start("date_time").alias("day_hour")
    ).agg(
        _count().alias("queries"),
        F.count(t).alias("answered"),
        F.percentile_approx(t, [0.5, 0.95], accuracy).alias("_q"),
        F.max(t).alias("max_reply_sec"),
        F.count_if(F.col("status").isin(list(codes))).alias("outage_queries"),
    )
    return g.select(
        "device",
        "day_hour",
        "queries",
        "answered",
        F.col("_q")[0].alias("median_reply_sec"),
        F.col("_q")[1].alias("p95_reply_sec"),
        "max_reply_sec",
        "outage_queries",
    )


def status_breakdown(logs: DataFrame, status: DataFrame) -> DataFrame:
    """Volume, clients and share of all queries per status, most used first.

    Every known code has a row, used or not; codes without an entry and NULL
    have one each as well, without name or description.
    """
    lg = distinct_logs(logs.select("id", "status", "client"))
    used = lg.groupBy("status").agg(
        _count().alias("num_queries"), F.count_distinct("client").alias("clients")
    )
    total = used.agg(F.sum("num_queries")).scalar()
    known = status.select("status_id", "status_name", "result", "description")
    every = known.join(used, known["status_id"] == used["status"], "full")
    queries = F.coalesce("num_queries", F.lit(0)).cast("long")
    return every.select(
        F.coalesce("status", "status_id").alias("status"),
        "status_name",
        "result",
        "description",
        queries.alias("num_queries"),
        F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.try_divide(queries, total).alias("share"),
    ).orderBy(F.desc("num_queries"), F.asc_nulls_last("status"))


def daily_report(window: DataFrame, all_time: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per local date and device: queries, blocked ones, domains, new domains and flagged hours.

    ``window`` is the view of the reported dates and ``all_time`` the view of
    all stored logs: a domain is new on the first date the device queried it.
    ``flagged`` holds the device-hours to count.
    """
    device, date = F.col("friendly_name").alias("device"), tu.local_date("date_time").alias("date")
    name = clean_domain("domain").alias("clean_domain")
    asked = window.groupBy(date, device, name).agg(
        _count().alias("n"), F.count_if(F.col("query_result") == "blocked").alias("blocked")
    )
    seen = all_time.groupBy(device, name).agg(F.min(tu.local_date("date_time")).alias("first_date"))
    known = asked.alias("a").join(
        seen.alias("s"),
        F.col("a.device").eqNullSafe(F.col("s.device")) & (F.col("a.clean_domain") == F.col("s.clean_domain")),
        "left",
    )
    days = known.groupBy("date", F.col("a.device").alias("device")).agg(
        F.sum("n").alias("total_queries"),
        F.sum("blocked").alias("blocked_queries"),
        F.count("a.clean_domain").alias("domains"),
        F.count_if(F.col("first_date") == F.col("date")).alias("new_domains"),
    )
    hours = flagged.groupBy(tu.local_date("day_hour").alias("date"), "device").agg(
        _count().alias("flagged_hours")
    )
    return days.join(hours, ["date", "device"], "left").fillna(0, ["flagged_hours"])
