"""Reports that join several jobs, recomputed row by row in plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from statistics import fmean, pstdev
from zoneinfo import ZoneInfo

import pytest

from conftest import _key, _norm, rows_of_spark
from dnsight.plans import activity, anomalies, domains, maintenance, places, statistics
from test_values import END, START, Tables, classes, clean, lower, upserted

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def t(odd_dir):
    return Tables(odd_dir)


def status_breakdown(t):
    rows, names = defaultdict(list), {r["status_id"]: tuple(r.values())[1:] for r in t.read("status_codes")}
    columns = list(t.read("status_codes")[0])[1:]
    for log in t.logs:
        rows[log["status"]].append(log["client"])
    for code in {*rows, *names}:
        text = dict(zip(columns, names.get(code, (None,) * 3)))
        used = rows.get(code, [])
        yield code, text["status_name"], text["result"], text["description"], len(used), len({*used} - {None}), len(used) / len(t.logs)


def traffic_by_country(t):
    rows, totals = defaultdict(list), Counter(r["device"] for r in t.view)
    for r in t.view:
        rows[r["device"], t.place(t.address(clean(r["domain"])))[0]].append(r)
    for (device, country), found in rows.items():
        blocked = sum(t.results.get(r["status"]) == "blocked" for r in found)
        names = {clean(r["domain"]) for r in found} - {None}
        yield device, country, len(found), blocked, len(names), len(found) / totals[device], min(r["at"] for r in found)


def volume_shift_dates(t):
    series = defaultdict(dict)
    for (device, day), n in t.daily(t.all_time).items():
        series[device][day] = math.log(n)
    for device, days in series.items():
        order = sorted(days)
        sides = {order[i]: [[days[d] for d in part] for part in (order[:i], order[i:])] for i in range(7, len(order) - 6)}
        if sides:
            spread = {day: sum(pstdev(s) ** 2 * len(s) for s in both) for day, both in sides.items()}
            day = min(d for d in spread if spread[d] <= min(spread.values()) + 1e-9)
            a, b = map(fmean, sides[day])
            yield device, day, len(order), math.exp(a), math.exp(b), math.exp(b - a)


def dns_tunnel_suspects(t):
    rows, zone = defaultdict(list), ZoneInfo("America/Chicago")
    for r in t.logs:
        name = r["client"] is not None and lower(re.sub(r"\.\Z", "", clean(r["domain"]) or ""))
        if name and any(len(part) >= 40 for part in name.split(".")[:-2]):
            at = dt.datetime.fromtimestamp(r["timestamp"], zone).replace(tzinfo=None)
            rows[r["client"], ".".join(name.split(".")[-2:])].append((name, at))
    for key, found in rows.items():
        names, at = {n for n, _ in found}, [a for _, a in found]
        yield *key, len(names), len(found), sum(len("".join(n.split(".")[:-2])) for n in names), min(at), max(at)


def flagged_hours(view):
    """Counts of all device-hours, and the scores of those that reach 3."""
    hourly, series = Counter((r["device"], r["at"].replace(minute=0, second=0)) for r in view), defaultdict(list)
    for (device, _), n in hourly.items():
        series[device].append(n)
    spread = {d: (fmean(x), pstdev(x)) for d, x in series.items() if d is not None}
    scores = {k: (n - spread[k[0]][0]) / spread[k[0]][1] for k, n in hourly.items() if k[0] in spread and spread[k[0]][1]}
    return hourly, {k: z for k, z in scores.items() if z >= 3}


def anomaly_incidents(t):
    hourly, flagged = flagged_hours(t.view)
    active, spiking = Counter(h for d, h in hourly if d is not None), Counter(h for _, h in flagged)
    wide = {h for h, n in spiking.items() if n >= 3 and n / active[h] >= 0.5}
    asked = Counter((r["device"], r["at"].replace(minute=0, second=0), clean(r["domain"])) for r in t.view)
    for device, start in sorted(flagged):
        if (device, start - HOUR) in flagged:
            continue
        hours = [start]
        while (device, hours[-1] + HOUR) in flagged:
            hours.append(hours[-1] + HOUR)
        quiet = {h for d, h in hourly if d == device and (d, h) not in flagged}
        during, usual = Counter(), Counter()
        for (d, h, name), n in asked.items():
            if d == device:
                during[name] += n * (h in hours)
                usual[name] += n * (h in quiet)
        excess = {n: during[n] - len(hours) * usual[n] / len(quiet) for n in during}
        cause = min(excess, key=lambda n: (-round(excess[n], 9), n is None, n or ""))
        total, peak = sum(hourly[device, h] for h in hours), max(flagged[device, h] for h in hours)
        yield device, start, hours[-1], total, peak, not wide.isdisjoint(hours), cause, during[cause], excess[cause]


def register(t):
    labels, kinds = {r["ip"]: r["friendly_name"] for r in t.read("device_labels")}, classes(t)
    for id_, hwaddr, ip, name, label, seen, kind in upserted(t):
        yield id_, hwaddr, ip, name, labels.get(ip, label), seen, kinds.get(ip, kind)


def nightly_report(t):
    devices = [(ip, label) for _, _, ip, _, label, _, kind in register(t) if kind == "IoT"]
    zone, rows = ZoneInfo("America/Chicago"), []
    for log in t.logs:
        at = dt.datetime.fromtimestamp(log["timestamp"], zone).replace(tzinfo=None)
        rows += [{**log, "at": at, "device": label} for ip, label in devices if ip == log["client"]]
    first, days = {}, defaultdict(list)
    for r in rows:
        key = r["device"], clean(r["domain"])
        first[key] = min(first.get(key, r["at"].date()), r["at"].date())
    view = [r for r in rows if START <= r["at"] <= END]
    spikes = Counter((h.date(), d) for d, h in flagged_hours(view)[1])
    for r in view:
        days[r["at"].date(), r["device"]].append(r)
    for (day, device), found in days.items():
        names = {clean(r["domain"]) for r in found} - {None}
        blocked = sum(t.results.get(r["status"]) == "blocked" for r in found)
        yield day, device, len(found), blocked, len(names), sum(first[device, n] == day for n in names), spikes[day, device]


def spike_alerts(t):
    series = defaultdict(list)
    for (device, hour), n in sorted(t.hourly().items(), key=lambda x: x[0][1]):
        past = series[device]
        if device is not None and len(past) >= 10 and pstdev(past) and (n - fmean(past)) / pstdev(past) >= 3 - 1e-9:
            yield device, hour, n, len(past), (n - fmean(past)) / pstdev(past)
        past.append(n)


EXPECTED = {
    activity.status_breakdown: status_breakdown,
    places.traffic_by_country: traffic_by_country,
    statistics.volume_shift_dates: volume_shift_dates,
    domains.dns_tunnel_suspects: dns_tunnel_suspects,
    anomalies.anomaly_incidents: anomaly_incidents,
    maintenance.build_device_register: register,
    maintenance.nightly_report: nightly_report,
    maintenance.stream_spike_alerts: spike_alerts,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_plain_python(spark, t, odd_dir, job):
    got = sorted(rows_of_spark(job(spark, odd_dir)), key=_key)
    want = sorted((tuple(map(_norm, row)) for row in EXPECTED[job](t)), key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b, strict=True):
            assert x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=2e-6), (a, b)
