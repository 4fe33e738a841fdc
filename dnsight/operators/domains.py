"""Domain-level analyses: cleaning, vendor classes, spans, daily counts, bursts.

Inputs are the enriched view ``v`` unless stated; ``device`` is the
friendly name. Raw domains are compared exactly; ``clean_domain`` is the
raw name cut before its first local search label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import (
    DEVICE_RULES,
    DOMAIN_RULES,
    ascii_lower,
    clean_domain,
    first_match,
)
from dnsight.operators.enrich import STUDY_END, distinct_logs
from dnsight.operators.topk import top_k_per_group

def _count() -> Column:
    return F.count(F.lit(1))


def clean_domains(logs: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw domain with its cleaned form."""
    d = logs.select("domain").where(F.col("domain").isNotNull()).distinct()
    return d.withColumn("clean_domain", clean_domain("domain"))


def domain_categories(logs: DataFrame, rules=DOMAIN_RULES) -> DataFrame:
    """Every distinct non-NULL cleaned domain with its vendor category."""
    c = clean_domains(logs).select("clean_domain").distinct()
    return c.withColumn("category", first_match("clean_domain", rules))


def device_groups(devices: DataFrame, rules=DEVICE_RULES) -> DataFrame:
    """Every distinct friendly name (NULL once) with its device family."""
    n = devices.select("friendly_name").distinct()
    return n.withColumn("device_group", first_match("friendly_name", rules))


def device_domains(v: DataFrame) -> DataFrame:
    """Distinct (device, raw domain) pairs; NULL is a value of its own."""
    return v.select(F.col("friendly_name").alias("device"), "domain").distinct()


def _named_clean(v: DataFrame) -> DataFrame:
    return v.select(
        F.col("friendly_name").alias("device"),
        clean_domain("domain").alias("clean_domain"),
        "date_time",
    ).where(F.col("device").isNotNull() & F.col("clean_domain").isNotNull())


def new_destinations(v: DataFrame, since: str = "2026-03-15") -> DataFrame:
    """Cleaned domains whose first contact by a device falls on or after ``since``."""
    g = _named_clean(v).groupBy("device", "clean_domain").agg(
        F.min("date_time").alias("first_seen"), _count().alias("total_queries")
    )
    return g.where(tu.local_date("first_seen") >= tu.date_literal(since)).orderBy(
        "first_seen", "device", "clean_domain"
    )


def client_fingerprint(logs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` cleaned domains per client address over all time, ties by domain."""
    lg = distinct_logs(logs.select("id", "client", "domain"))
    lg = lg.where(F.col("client").isNotNull() & F.col("domain").isNotNull())
    pairs = lg.groupBy("client", clean_domain("domain").alias("clean_domain")).agg(
        _count().alias("num_queries")
    )
    ranked = top_k_per_group(
        pairs,
        ["client"],
        [F.desc("num_queries"), F.asc("clean_domain")],
        k,
        tie_cols=["clean_domain"],
    )
    return ranked.select("client", "clean_domain", "num_queries", "rank")


def unregistered_clients(logs: DataFrame, devices: DataFrame, tz: str = tu.DEFAULT_ZONE) -> DataFrame:
    """Client addresses with traffic but no device row, with volume and span."""
    known = devices.select(F.col("ip").alias("client")).where(F.col("client").isNotNull()).distinct()
    lg = logs.select("id", "timestamp", "domain", "client").where(F.col("client").isNotNull())
    lg = distinct_logs(lg.join(known, "client", "left_anti"))
    t = tu.local_time(F.col("timestamp"), tz)
    return (
        lg.withColumn("_t", t)
        .groupBy("client")
        .agg(
            _count().alias("num_queries"),
            F.count_distinct("domain").alias("distinct_domains"),
            F.min("_t").alias("first_seen"),
            F.max("_t").alias("last_seen"),
        )
        .orderBy(F.desc("num_queries"), "client")
    )


def _one_device(v: DataFrame, device: str) -> DataFrame:
    return v.where(F.col("friendly_name") == F.lit(device))


def top_domains(v: DataFrame, device: str = "3D-Printer", date: str = "2026-04-06") -> DataFrame:
    """Every raw domain of one device-day, busiest first (no limit)."""
    d = _one_device(v, device).where(tu.local_date("date_time") == tu.date_literal(date))
    return (
        d.groupBy("domain")
        .agg(_count().alias("num_queries"))
        .orderBy(F.desc("num_queries"), F.asc_nulls_last("domain"))
    )


def _with_domain(v: DataFrame, device: str, domain: DataFrame) -> DataFrame:
    """One device's queries to the raw domain held by a one-row frame."""
    d = _one_device(v, device)
    picked = F.broadcast(domain.select(F.col("domain").alias("_pick")).limit(1))
    return d.join(picked, d["domain"].eqNullSafe(picked["_pick"]), "left_semi")


def domain_span(v: DataFrame, device: str, domain: DataFrame) -> DataFrame:
    """First and last contact of one device with one raw domain over the view, in one row.

    ``domain`` is a one-row frame, such as the busiest domain of a day.
    """
    g = _with_domain(v, device, domain).agg(
        F.min("date_time").alias("first_ping"),
        F.max("date_time").alias("last_ping"),
        _count().alias("total_queries"),
    )
    secs = F.timestamp_diff("SECOND", F.col("first_ping"), F.col("last_ping"))
    return g.withColumn("duration_hours", (secs / F.lit(3600.0)).cast("double"))


def domain_hourly(
    v: DataFrame, device: str, domain: DataFrame, date: str = "2026-04-06"
) -> DataFrame:
    """Hourly contact counts of one device with one raw domain on one local date."""
    d = _with_domain(v, device, domain).where(tu.local_date("date_time") == tu.date_literal(date))
    return (
        d.groupBy(tu.hour_start("date_time").alias("hour"))
        .agg(_count().alias("queries"))
        .orderBy("hour")
    )


def domain_daily_counts(v: DataFrame, device: str = "3D-Printer") -> DataFrame:
    """One device's daily count per raw domain."""
    d = _one_device(v, device)
    return (
        d.groupBy(tu.local_date("date_time").alias("date"), "domain")
        .agg(_count().alias("num_queries"))
        .orderBy("date", F.asc_nulls_last("domain"))
    )


def domain_stats(v: DataFrame, device: str = "3D-Printer", rules=DOMAIN_RULES) -> DataFrame:
    """Per cleaned domain of one device: volume, active days (after cleaning) and vendor."""
    d = _one_device(v, device).select(
        clean_domain("domain").alias("clean_domain"), tu.local_date("date_time").alias("date")
    )
    g = d.groupBy("clean_domain").agg(
        _count().alias("total_queries"), F.count_distinct("date").alias("active_days")
    )
    return g.withColumn("category", first_match("clean_domain", rules)).orderBy(
        F.desc("total_queries"), F.asc_nulls_last("clean_domain")
    )


def rare_domain_bursts(v: DataFrame, max_days: int = 2, min_queries: int = 100) -> DataFrame:
    """Heavy traffic from a device to a cleaned domain seen on very few dates."""
    d = _named_clean(v).withColumn("date", tu.local_date("date_time"))
    g = d.groupBy("device", "clean_domain").agg(
        _count().alias("total_queries"),
        F.count_distinct("date").alias("active_days"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
    )
    return g.where(
        (F.col("active_days") <= F.lit(max_days)) & (F.col("total_queries") >= F.lit(min_queries))
    )



def heavy_hitter_domains(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most queried cleaned domains over all time (each id once, NULL domain left out).

    The counts are exact, which meets any error allowance: the grouped
    count combines map-side, so one row per (task, cleaned domain) crosses
    the network, and the final top-k is taken per partition before a
    bounded merge. ``est_count`` is a double so a sketch could replace it.
    """
    lg = distinct_logs(logs.select("id", "domain")).where(F.col("domain").isNotNull())
    counts = lg.groupBy(clean_domain("domain").alias("clean_domain")).agg(_count().alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("clean_domain")).limit(int(k))
    return top.select("clean_domain", F.col("n").cast("double").alias("est_count"))


def blocked_domains(v: DataFrame) -> DataFrame:
    """Per device, each cleaned domain the resolver blocked and its share of the device's blocks.

    Rows of the view whose ``query_result`` is ``blocked`` are counted per
    (device, cleaned domain); ``share`` divides by the device's blocked
    rows. Device totals come from a grouped sum joined back, not a window,
    so a device with very many distinct blocked names is not ranked in one
    task. NULL device and NULL domain are groups of their own. Ordered by
    device, then blocked count descending, then domain.
    """
    b = v.where(F.col("query_result") == F.lit("blocked")).select(
        F.col("friendly_name").alias("device"), clean_domain("domain").alias("clean_domain")
    )
    per = b.groupBy("device", "clean_domain").agg(_count().alias("blocked_queries"))
    totals = per.groupBy(F.col("device").alias("_device")).agg(
        F.sum("blocked_queries").alias("_total")
    )
    out = per.join(totals, per["device"].eqNullSafe(totals["_device"]), "inner")
    return out.select(
        "device",
        "clean_domain",
        "blocked_queries",
        (F.col("blocked_queries") / F.col("_total")).alias("share"),
    ).orderBy(
        F.asc_nulls_last("device"), F.desc("blocked_queries"), F.asc_nulls_last("clean_domain")
    )


def _week_event(week: Column, on: int, new: Column, kept: Column, back: Column, gone: int) -> Column:
    """One churn event of a (device, domain) pair in a week, as 0/1 counters."""
    return F.struct(
        week.alias("week"),
        F.lit(on).alias("_on"),
        new.cast("int").alias("_new"),
        kept.cast("int").alias("_kept"),
        back.cast("int").alias("_back"),
        F.lit(gone).alias("_gone"),
    )


def device_domain_churn(v: DataFrame, until: str = STUDY_END) -> DataFrame:
    """Per device and week (Monday start, local dates): how its cleaned domains turn over.

    ``domains`` were queried that week; of them ``new_domains`` for the
    first time in the window, ``kept_domains`` also the week before, and
    ``returning_domains`` after at least one silent week.
    ``dropped_domains`` were queried the week before but not this one, so
    the week after a device's last active week has a row with
    ``domains`` 0. Weeks that start after ``until``, where the view ends,
    have no queries to judge by and no row. Work runs on the distinct
    (device, domain, week) table: its window groups hold one row per week
    of one pair.
    """
    weeks = (
        _named_clean(v)
        .select("device", "clean_domain", tu.week_start(tu.local_date("date_time")).alias("week"))
        .distinct()
    )
    w = Window.partitionBy("device", "clean_domain").orderBy("week")
    marked = weeks.select(
        "device",
        "clean_domain",
        "week",
        F.date_diff("week", F.lag("week").over(w)).alias("_since"),
        F.date_diff(F.lead("week").over(w), "week").alias("_until"),
    )
    since, again, no = F.col("_since"), F.col("_until"), F.lit(False)
    # Each row yields its own week's event and, when the pair is silent the
    # week after, a drop event for that week: one pass over the window.
    here = _week_event(
        F.col("week"), 1, since.isNull(), since.eqNullSafe(7), F.coalesce(since > 7, no), 0
    )
    following = F.date_add("week", 7)
    dropped = F.when(
        (again.isNull() | (again > 7)) & (following <= tu.date_literal(until[:10])),
        _week_event(following, 0, no, no, no, 1),
    )
    events = (
        marked.select("device", F.explode(F.array(here, dropped)).alias("_e"))
        .where(F.col("_e").isNotNull())
        .select("device", "_e.*")
    )
    return (
        events.groupBy("device", "week")
        .agg(
            F.sum("_on").cast("long").alias("domains"),
            F.sum("_new").cast("long").alias("new_domains"),
            F.sum("_kept").cast("long").alias("kept_domains"),
            F.sum("_back").cast("long").alias("returning_domains"),
            F.sum("_gone").cast("long").alias("dropped_domains"),
        )
    )


def dns_tunnel_suspects(
    logs: DataFrame, min_label: int = 40, tz: str = tu.DEFAULT_ZONE
) -> DataFrame:
    """Clients that query many long, ever-changing names under one domain.

    Data smuggled out through a resolver sits in the labels before the last
    two. Names with such a label of at least ``min_label`` characters are
    counted per client and parent domain, each distinct name once;
    ``payload_chars`` is what they could have carried.
    """
    name = ascii_lower(F.regexp_replace(clean_domain("domain"), r"\.\z", ""))
    labels = F.split(name, r"\.")
    payload = F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0)))
    long = logs.where(F.col("client").isNotNull() & (F.length("domain") >= F.lit(min_label)))
    long = long.where(F.exists(payload, lambda part: F.length(part) >= F.lit(min_label)))
    # Few rows are left to compare by id.
    rows = distinct_logs(long.select("id", "timestamp", "client", "domain"))
    names = (
        rows.select("client", name.alias("name"), tu.local_time("timestamp", tz).alias("_t"))
        .groupBy("client", "name")
        .agg(_count().alias("n"), F.min("_t").alias("first"), F.max("_t").alias("last"))
    )
    parts = F.split("name", r"\.")
    return (
        names.groupBy("client", F.array_join(F.slice(parts, -2, 2), ".").alias("parent"))
        .agg(
            _count().alias("long_names"),
            F.sum("n").alias("num_queries"),
            F.sum(
                F.length(F.array_join(F.slice(parts, 1, F.size(parts) - 2), "")).cast("long")
            ).alias("payload_chars"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .orderBy(F.desc("payload_chars"), "client", "parent")
    )
