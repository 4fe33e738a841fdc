"""Intervals, levels and cases against plain searches, on made-up series and the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dnsight.operators import series
from dnsight.operators.rhythm import cut_levels, find_period, volume_levels
from dnsight.plans import anomalies, common, domains, investigation
from test_values import Tables, clean


def seconds(*times):
    active = np.zeros(86400, bool)
    active[np.concatenate(times).astype(int)] = True
    return active


def test_a_period_is_found_among_other_queries_and_not_in_chance():
    rng = np.random.default_rng(4)
    loop = np.arange(1000, 11000, 5)
    assert find_period(seconds(loop), 600, 0.3)[1] == 5
    assert find_period(seconds(loop, rng.integers(0, 86400, 2000)), 600, 0.3)[1] == 5
    assert find_period(seconds(np.arange(0, 86400, 300)), 600, 0.3)[1] == 300
    assert find_period(seconds(rng.integers(0, 86400, 4000)), 600, 0.3)[1] is None
    assert find_period(seconds(np.arange(5000)), 600, 0.3)[1] is None


def best_cut(values, min_length, penalty):
    """The cheapest of all cuts, by trying each."""
    n = len(values)
    found = []
    for levels in range(1, max(1, n // min_length) + 1):
        for cuts in combinations(range(1, n), levels - 1):
            edges = [0, *cuts, n]
            if levels > 1 and min(b - a for a, b in zip(edges, edges[1:])) < min_length:
                continue
            cost = penalty * (levels - 1)
            for a, b in zip(edges, edges[1:]):
                mean = sum(values[a:b]) / (b - a)
                cost += sum((x - mean) ** 2 for x in values[a:b])
            found.append((cost, levels, edges[:-1]))
    least = min(found)[0]
    return min((levels, starts) for cost, levels, starts in found if cost <= least + 1e-9)[1]


@pytest.mark.parametrize("seed", range(40))
def test_levels_match_a_search_of_all_cuts(seed):
    rng = random.Random(seed)
    values = [float(rng.choice([0, 0, 1, 3])) for _ in range(rng.randint(1, 12))]
    penalty = rng.choice([0.0, 0.5, 1.0, 2.0])
    assert cut_levels(np.array(values), 2, penalty) == best_cut(values, 2, penalty)


def test_levels_of_planted_changes(spark):
    day = dt.date(2026, 1, 1)
    rows = [("lamp", day + dt.timedelta(i), n) for i, n in enumerate([10] * 20 + [1000] * 20 + [10] * 20)]
    rows += [("flat", day + dt.timedelta(2 * i), 50 + i % 3) for i in range(60)] + [("new", day, 4)]
    random.Random(1).shuffle(rows)
    got = volume_levels(spark.createDataFrame(rows, "device string, date date, num_queries long")).collect()
    lamp = sorted(tuple(r)[1:] for r in got if r.device == "lamp")
    assert [(r[0], (r[1] - day).days, (r[2] - day).days, r[3]) for r in lamp] == [(1, 0, 19, 20), (2, 20, 39, 20), (3, 40, 59, 20)]
    assert [r[4] for r in lamp] == pytest.approx([10, 1000, 10]) and lamp[0][5] is None
    assert [r[5] for r in lamp[1:]] == pytest.approx([100, 0.01])
    assert [(r.level_no, r.active_days) for r in got if r.device == "flat"] == [(1, 60)]
    assert [tuple(r)[1:5] for r in got if r.device == "new"] == [(1, day, day, 1)]


def test_cases_hold_every_finding_once(spark, odd_dir):
    tables = Tables(odd_dir)
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    findings = [(r.device, r.start_hour, r.end_hour + hour - second, 0, r.network_wide) for r in anomalies.anomaly_incidents(spark, odd_dir).collect()]
    for burst in domains.rare_domain_bursts(spark, odd_dir).collect():
        days: dict = {}
        for r in tables.view:
            if r["device"] == burst.device and clean(r["domain"]) == burst.clean_domain:
                days.setdefault(r["at"].date(), []).append(r["at"])
        findings += [(burst.device, min(times), max(times), 1, False) for times in days.values()]
    for r in investigation.volume_levels(spark, odd_dir).collect():
        if r.level_no > 1 and dt.date(2026, 3, 1) <= r.start_date <= dt.date(2026, 4, 25):
            start = dt.datetime.combine(r.start_date, dt.time())
            findings.append((r.device, start, start + 24 * hour - second, 2, False))
    cases: list = []
    for device, first, last, kind, wide in sorted(findings):
        if cases and cases[-1][0] == device and first <= cases[-1][2]:
            cases[-1][2] = max(cases[-1][2], last)
        else:
            cases.append([device, first, last, 0, 0, 0, False])
        cases[-1][3 + kind] += 1
        cases[-1][6] |= wide
    want = []
    for device, first, last, *kinds, wide in cases:
        asked = Counter(clean(r["domain"]) for r in tables.view if r["device"] == device and first <= r["at"] <= last)
        most = min(asked, key=lambda d: (-asked[d], d is None, d or ""))
        want.append((device, first, last, *kinds, sum(asked.values()), most, wide))
    got = [tuple(r) for r in investigation.investigation_cases(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_incidents_tell_missing_names_from_empty_ones(spark):
    """A made-up device: a few queries without a name each hour, one hour with many, and names that are cleaned to nothing."""
    start = dt.datetime(2026, 3, 2)
    rows = []
    for hour in range(40):
        at = start + dt.timedelta(hours=hour)
        rows += [("lamp", ".lan", at)] * 2 + [("lamp", None, at)] * (62 if hour == 30 else 2)
    view = spark.createDataFrame(rows, "friendly_name string, domain string, date_time timestamp_ntz")
    found = series.anomaly_incidents(view).collect()
    assert [(r.clean_domain, r.domain_queries) for r in found] == [(None, 62)]
    assert math.isclose(found[0].excess_queries, 60)
