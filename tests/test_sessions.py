"""Retry sessions against a brute-force split, whatever the bucket size."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from dnsight.operators.sessions import query_cadence, retry_sessions

BASE = datetime(2026, 4, 6, 9, 58, 0)
SCHEMA = "id long, device string, domain string, date_time timestamp_ntz"


def half_away(x: float) -> int:
    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


def brute(rows, gap_seconds=300):
    groups = {}
    for i, dev, dom, t in rows:
        groups.setdefault((dev, dom), []).append((t, i))
    out = {}
    for key, items in groups.items():
        items.sort()
        sessions = []
        prev = None
        for t, _ in items:
            gap = None if prev is None else (t - prev).total_seconds()
            if prev is None or gap >= gap_seconds:
                sessions.append({"start": t, "end": t, "n": 0, "gaps": []})
            s = sessions[-1]
            s["end"], s["n"] = t, s["n"] + 1
            if gap is not None:
                s["gaps"].append(gap)
            prev = t
        for num, s in enumerate(sessions, 1):
            g = s["gaps"]
            out[(*key, num)] = (
                s["start"],
                s["end"],
                s["n"],
                half_away(max(g)) if g else None,
                half_away(sum(g) / len(g)) if g else None,
            )
    return out


def run(spark, rows, bucket_seconds):
    df = spark.createDataFrame(rows, SCHEMA)
    got = retry_sessions(df, bucket_seconds=bucket_seconds).collect()
    return {
        (r.device, r.domain, r.session_num): (
            r.session_start,
            r.session_end,
            r.query_count,
            r.session_gap,
            r.avg_gap_sec,
        )
        for r in got
    }


def test_worked_example(spark):
    secs = [0, 0, 299, 599, 599, 604, 1000]
    rows = [(i, "P", "x.test", BASE + timedelta(seconds=s)) for i, s in enumerate(secs)]
    got = run(spark, rows, 600)
    assert [got[("P", "x.test", n)][2:] for n in (1, 2, 3)] == [
        (3, 299, 150),
        (3, 300, 102),
        (1, 396, 396),
    ]


@pytest.mark.parametrize("bucket_seconds", [60, 600, 3600])
def test_matches_brute_force(spark, bucket_seconds):
    rng = random.Random(7)
    rows = []
    i = 0
    # Made-up traffic: bursts, tight loops, long idle stretches, NULL device and domain.
    for dev in ["Printer", "Plug", None]:
        for dom in ["a.test", "B.test.lan", None]:
            t = BASE + timedelta(seconds=rng.randint(0, 900))
            for _ in range(rng.randint(1, 60)):
                t += timedelta(seconds=rng.choice([0, 1, 5, 60, 299, 300, 301, 599, 3000]))
                rows.append((i, dev, dom, t))
                i += 1
    rng.shuffle(rows)
    assert run(spark, rows, bucket_seconds) == brute(rows)


def test_sizes_add_up(spark):
    rows = [(i, "P", "x.test", BASE + timedelta(seconds=7 * i % 1900)) for i in range(500)]
    got = run(spark, rows, 600)
    assert sum(v[2] for v in got.values()) == len(rows)


def brute_cadence(rows):
    groups = {}
    for i, dev, dom, t in rows:
        groups.setdefault((dev, dom), []).append((t, i))
    out = {}
    for key, items in groups.items():
        items.sort()
        times = [t for t, _ in items]
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        hours = {t.replace(minute=0, second=0, microsecond=0) for t in times}
        median = float(np.percentile(gaps, 50)) if gaps else None
        out[key] = (len(times), median, len(times) / len(hours))
    return out


@pytest.mark.parametrize("bucket_seconds", [60, 600])
def test_cadence_matches_brute_force(spark, bucket_seconds):
    rng = random.Random(11)
    rows = []
    i = 0
    # Made-up traffic: an every-5-seconds loop across bucket and hour edges, repeats at
    # one instant, idle stretches, a single-query group, NULL device and domain.
    for dev in ["Plug", "Cam", None]:
        for dom in ["a.test", None]:
            t = BASE + timedelta(seconds=rng.randint(0, 900))
            for _ in range(rng.randint(2, 80)):
                t += timedelta(seconds=rng.choice([0, 5, 5, 5, 17, 299, 601, 4000]))
                rows.append((i, dev, dom, t))
                i += 1
    rows.append((i, "Lone", "z.test", BASE))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r.device, r.domain): (r.num_queries, r.median_gap_sec, r.queries_per_active_hour)
        for r in query_cadence(df, bucket_seconds=bucket_seconds).collect()
    }
    want = brute_cadence(rows)
    assert got.keys() == want.keys()
    for key, (n, median, rate) in want.items():
        g = got[key]
        assert g[0] == n
        assert (g[1] is None) == (median is None)
        if median is not None:
            assert math.isclose(g[1], median, abs_tol=1e-9)
        assert math.isclose(g[2], rate, rel_tol=1e-12)
