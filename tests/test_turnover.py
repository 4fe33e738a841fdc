"""Weekly domain churn against a brute-force set walk, and reply percentiles by rank."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from dnsight.operators.activity import reply_latency_hours
from dnsight.operators.domains import device_domain_churn
from dnsight.functions.domains import LOCAL_SUFFIXES

VIEW_SCHEMA = "friendly_name string, domain string, date_time timestamp_ntz, status int, reply_time float"


def _t(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, minutes=minute)


def _clean(domain: str) -> str:
    labels = domain.split(".")
    for i, label in enumerate(labels[1:], start=1):
        if label in LOCAL_SUFFIXES:
            return ".".join(labels[:i])
    return domain


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def brute_churn(rows, until=dt.date(2026, 4, 26)) -> dict:
    seen = defaultdict(set)
    for name, domain, when, *_ in rows:
        if name is None or domain is None:
            continue
        seen[(name, _monday(when.date()))].add(_clean(domain))
    out = {}
    devices = {d for d, _ in seen}
    for dev in devices:
        weeks = sorted(w for d, w in seen if d == dev)
        before: set = set()
        for w in sorted(set(weeks) | {x + dt.timedelta(days=7) for x in weeks}):
            if w > until:
                continue
            now = seen.get((dev, w), set())
            last = seen.get((dev, w - dt.timedelta(days=7)), set())
            out[(dev, w)] = (
                len(now),
                len(now - before),
                len(now & last),
                len((now & before) - last),
                len(last - now),
            )
            before |= now
    return out


def test_churn_matches_brute_force(spark):
    rows = [
        # Week of 2026-03-02: two domains, one with a search suffix and mixed copies.
        ("Cam", "a.example", _t("2026-03-02"), 2, 0.01),
        ("Cam", "a.example.lan", _t("2026-03-03"), 2, 0.02),
        ("Cam", "b.example", _t("2026-03-08", 23, 59), 2, 0.03),
        # Next week keeps a, drops b, adds c.
        ("Cam", "a.example", _t("2026-03-09", 0, 1), 2, 0.01),
        ("Cam", "c.example.wlan0.x", _t("2026-03-10"), 2, None),
        # A silent week, then b returns.
        ("Cam", "b.example", _t("2026-03-24"), 2, 0.05),
        ("Cam", "b.example", _t("2026-03-24"), 2, 0.05),
        # The week after this one starts after the window and shows no drop.
        ("Lamp", "l.example", _t("2026-04-21"), 2, 0.05),
        # Another device, one week only; a NULL device and a NULL domain drop out.
        ("Plug", "p.example", _t("2026-03-04"), 3, 0.2),
        (None, "x.example", _t("2026-03-04"), 3, 0.2),
        ("Plug", None, _t("2026-03-05"), 3, 0.2),
    ]
    df = spark.createDataFrame(rows, VIEW_SCHEMA)
    got = {
        (r["device"], r["week"]): (
            r["domains"],
            r["new_domains"],
            r["kept_domains"],
            r["returning_domains"],
            r["dropped_domains"],
        )
        for r in device_domain_churn(df).collect()
    }
    assert got == brute_churn(rows)
    assert [w for d, w in got if d == "Lamp"] == [dt.date(2026, 4, 20)]
    assert got[("Cam", dt.date(2026, 3, 9))] == (2, 1, 1, 0, 1)
    assert got[("Cam", dt.date(2026, 3, 23))] == (1, 0, 0, 1, 0)
    assert got[("Cam", dt.date(2026, 3, 16))] == (0, 0, 0, 0, 2)


def test_reply_percentiles_are_within_the_stated_rank_error(spark):
    rng = random.Random(3)
    times = [rng.expovariate(20) for _ in range(20_000)]
    rows = [("Cam", "a.example", _t("2026-03-02", 8, i % 60), 2, t) for i, t in enumerate(times)]
    rows += [
        ("Cam", "a.example", _t("2026-03-02", 8, 50), 15, None),
        ("Cam", "a.example", _t("2026-03-02", 9, 5), 17, None),
        (None, "a.example", _t("2026-03-02", 8, 10), 2, 0.7),
    ]
    df = spark.createDataFrame(rows, VIEW_SCHEMA).repartition(7)
    out = {(r["device"], r["day_hour"].hour): r for r in reply_latency_hours(df, accuracy=200).collect()}
    eight, want = out[("Cam", 8)], np.sort(np.float32(times).astype(float))
    assert (eight["queries"], eight["answered"], eight["outage_queries"]) == (20_001, 20_000, 1)
    for name, share in (("median_reply_sec", 0.5), ("p95_reply_sec", 0.95)):
        assert abs(np.searchsorted(want, eight[name]) / len(want) - share) <= 1 / 200, name
    assert eight["max_reply_sec"] == want[-1]
    nine = out[("Cam", 9)]
    assert (nine["queries"], nine["answered"], nine["outage_queries"]) == (1, 0, 1)
    assert nine["median_reply_sec"] is None and nine["max_reply_sec"] is None
    assert out[(None, 8)]["median_reply_sec"] == np.float32(0.7)
