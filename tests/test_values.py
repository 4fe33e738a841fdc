"""Job results over small tables with odd rows, recomputed row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from statistics import median, pstdev
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from conftest import _key, _norm, rows_of_spark
from dnsight.functions.domains import CATEGORY_COLORS, DEVICE_RULES, DOMAIN_RULES, GROUP_COLORS
from dnsight.operators.statistics import uniformity_test
from dnsight.plans import anomalies, domains, maintenance, places, statistics

START, END = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 26)
PRINTER, PLUG = "3D-Printer", "Smart Plug"


def clean(domain):
    found = domain and re.search(r"\.(lan|wlan0|#)(?=\.|\Z)", domain)
    return domain[: found.start()] if found else domain


def rule(text, rules):
    return next((name for name, parts in rules if text and any(p in text for p in parts)), "Other")


def lower(text):
    return text and re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def number(ip):
    parts = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", ip or "", re.A)
    parts = parts and [int(p) for p in parts.groups()]
    return sum(p << s for p, s in zip(parts, (24, 16, 8, 0))) if parts and max(parts) < 256 else None


class Tables:
    """The tables of a folder as lists of rows, and what several jobs build on."""

    def __init__(self, folder):
        self.folder = folder
        self.raw_logs = self.read("dns_logs")
        self.logs = list({r["id"]: r for r in self.raw_logs}.values())
        self.devices = self.read("network_devices")
        self.results = {r["status_id"]: r["result"] for r in self.read("status_codes")}
        zone = ZoneInfo("America/Chicago")
        self.all_time = [
            {**log, "device": d["friendly_name"], "at": dt.datetime.fromtimestamp(log["timestamp"], zone).replace(tzinfo=None)}
            for log in self.logs
            for d in self.devices
            if log["client"] == d["ip"] and d["device_type"] == "IoT"
        ]
        self.view = [r for r in self.all_time if START <= r["at"] <= END]
        self.answers = defaultdict(list)
        for r in self.read("resolutions"):
            if number(r["ip"]) is not None:
                self.answers[lower(re.sub(r"\.\Z", "", r["domain"]))].append((number(r["ip"]), r["ip"]))
        self.blocks = {}
        for r in self.read("geo_blocks"):
            ip, _, length = r["network"].partition("/")
            if number(ip) is not None and re.fullmatch(r"\d{1,2}", length) and int(length) <= 32:
                if number(ip) % (1 << (32 - int(length))) == 0:
                    self.blocks[int(length), number(ip)] = (r["country"], r["city"], r["lat"], r["long"])

    def read(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def address(self, domain):
        found = self.answers.get(lower(re.sub(r"\.\Z", "", domain))) if domain is not None else None
        return min(found)[1] if found else None

    def place(self, ip):
        n = number(ip)
        for length in range(32, -1, -1) if n is not None else ():
            found = self.blocks.get((length, n >> (32 - length) << (32 - length)))
            if found:
                return found
        return (None,) * 4

    def hourly(self):
        return Counter((r["device"], r["at"].replace(minute=0, second=0)) for r in self.view)

    def daily(self, rows):
        return Counter((r["device"], r["at"].date()) for r in rows if r["device"] is not None)

    def destinations(self):
        for device, domain in {(r["device"], r["domain"]) for r in self.view}:
            ip = self.address(clean(domain))
            if ip and self.place(ip)[2] is not None:
                yield (device, domain, clean(domain), rule(device, DEVICE_RULES), ip, *self.place(ip))


@pytest.fixture(scope="module")
def t(odd_dir):
    return Tables(odd_dir)


def per_domain(t, device=PRINTER):
    seen = defaultdict(list)
    for r in t.view:
        if r["device"] == device:
            seen[clean(r["domain"])].append(r["at"].date())
    return [(d, len(days), len(set(days)), rule(d, DOMAIN_RULES)) for d, days in seen.items()]


def pairs(t):
    seen = defaultdict(list)
    for r in t.view:
        if r["device"] is not None and r["domain"] is not None:
            seen[r["device"], clean(r["domain"])].append(r["at"])
    return seen


def storm_domain(t):
    rows = [r for r in t.view if r["device"] == PRINTER and r["at"].date() == dt.date(2026, 4, 6)]
    counts = Counter(r["domain"] for r in rows)
    return min(counts, key=lambda d: (-counts[d], d is None, d or "")), rows


def domain_span(t):
    domain, _ = storm_domain(t)
    at = [r["at"] for r in t.view if r["device"] == PRINTER and r["domain"] == domain]
    return [(min(at), max(at), len(at), (max(at) - min(at)).total_seconds() / 3600)]


def domain_hourly(t):
    domain, rows = storm_domain(t)
    return Counter(r["at"].replace(minute=0, second=0) for r in rows if r["domain"] == domain).items()


def domain_locations(t):
    return [(*row, ip := t.address(row[0]), *t.place(ip)) for row in per_domain(t)]


def domain_markers(t):
    found = [r for r in domain_locations(t) if r[7] is not None and r[8] is not None]
    low, high = (f((r[1] for r in found), default=0) for f in (min, max))
    for name, total, _, category, _, _, _, lat, long in found:
        size = 5 + (total - low) / (high - low) * 45 if high > low else 5.0
        yield name, lat, long, size, CATEGORY_COLORS.get(category, "gray"), f"{name}<br>{category}<br>{total} queries"


def destination_markers(t):
    for device, _, name, group, _, _, _, lat, long in t.destinations():
        yield device, lat, long, 5.0, GROUP_COLORS[group], f"{name}<br>{group}<br>", int(group == "3D-Printer")


def location_overlap(t):
    spots = defaultdict(lambda: ([], []))
    for device, *_, country, city, lat, long in t.destinations():
        if device in ("Echo Dot", "Echo Show"):
            spots[lat, long][device == "Echo Show"].append((country is None, country or "", city is None, city or ""))
    for (lat, long), (a, b) in spots.items():
        no_country, country, no_city, city = min(a or b)
        label = "Both Echo's" if a and b else "Echo Dot" if a else "Echo Show"
        yield label, lat, long, None if no_country else country, None if no_city else city


def lookup_coverage(t):
    raw = defaultdict(set)
    for r in t.view:
        raw[r["device"]].add(r["domain"])
    for device, names in raw.items():
        names = names - {None}
        cleaned = {clean(n) for n in names}
        ips = {n: t.address(n) for n in cleaned}
        yield device, len(names), len(cleaned), sum(ip is not None for ip in ips.values()), sum(
            t.place(ip)[2] is not None for ip in ips.values()
        )


def address_validation(t):
    columns = {
        "dns_logs.client": {r["client"] for r in t.raw_logs},
        "network_devices.ip": {r["ip"] for r in t.devices},
        "resolutions.ip": {r["ip"] for r in t.read("resolutions")},
    }
    return [(s, ip, number(ip) is not None, number(ip)) for s, ips in columns.items() for ip in ips - {None}]


def refinement(t):
    series = defaultdict(dict)
    for (device, hour), n in t.hourly().items():
        series[device][hour] = n
    for device, hours in series.items():
        flagged, at, m, s = {}, 0, 0, 0
        while device is not None:
            free = [n for hour, n in hours.items() if hour not in flagged]
            if len(free) < 2 or pstdev(free) == 0:
                break
            at, m, s = at + 1, sum(free) / len(free), pstdev(free)
            new = {h: at for h, n in hours.items() if h not in flagged and (n - m) / s >= 3}
            if not new:
                break
            flagged |= new
        for hour, found in flagged.items():
            yield device, hour, hours[hour], (hours[hour] - m) / s, found


def baseline_shift(t):
    sides = defaultdict(lambda: ([], []))
    for (device, day), n in t.daily(t.all_time).items():
        sides[device][day >= dt.date(2026, 4, 23)].append(n)
    for device, (a, b) in sides.items():
        yield device, float(median(a)) if a else None, float(median(b)) if b else None, median(b) / median(a) if a and b else None


def day_group_uplift(t):
    days = Counter(r["at"].date() for r in t.view if r["device"] not in (None, PLUG))
    a = [n for day, n in days.items() if day.isoweekday() in (5, 6, 7)]
    b = [n for day, n in days.items() if day.isoweekday() not in (5, 6, 7)]
    a, b = sum(a) / len(a), sum(b) / len(b)
    return [(a, b, 100 * (a - b) / b)]


def client_fingerprint(t):
    counts = defaultdict(Counter)
    for r in t.logs:
        if r["client"] is not None and r["domain"] is not None:
            counts[r["client"]][clean(r["domain"])] += 1
    for client, names in counts.items():
        for rank, (name, n) in enumerate(sorted(names.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            yield client, name, n, rank


def unregistered_clients(t):
    known, seen = {d["ip"] for d in t.devices}, defaultdict(list)
    for r in t.logs:
        if r["client"] is not None and r["client"] not in known:
            seen[r["client"]].append(r)
    zone = ZoneInfo("America/Chicago")
    for client, rows in seen.items():
        at = [dt.datetime.fromtimestamp(r["timestamp"], zone).replace(tzinfo=None) for r in rows]
        yield client, len(rows), len({r["domain"] for r in rows} - {None}), min(at), max(at)


def heavy_hitters(t):
    counts = Counter(clean(r["domain"]) for r in t.logs if r["domain"] is not None)
    return [(d, float(n)) for d, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]]


def with_changed(t, column, values):
    return [tuple({**d, column: values.get(d["ip"], d[column])}.values()) for d in t.devices]


def classes(t):
    return {r["ip"]: r["device_type"] for r in sorted(t.read("device_classes"), key=lambda r: r["list_no"])}


def upserted(t):
    seen = defaultdict(list)
    for r in t.read("device_observations"):
        seen[lower(r["hwaddr"]), r["ip"]].append((r["seen_at"], r["name"]))
    named = lambda rows: max(((at, n) for at, n in rows if n is not None), default=(None, None))[1]
    for d in t.devices:
        rows = seen.get(pair(d), [])
        last = max((at for at in (d["last_seen"], *(at for at, _ in rows)) if at is not None), default=None)
        yield tuple({**d, "name": named(rows) if d["name"] is None else d["name"], "last_seen": last}.values())
    seen = {k: v for k, v in seen.items() if k not in set(map(pair, t.devices))}
    top = max(d["id"] for d in t.devices)
    for n, (hwaddr, ip) in enumerate(sorted(seen, key=lambda k: (min(seen[k])[0], *k)), 1):
        rows = seen[hwaddr, ip]
        yield top + n, hwaddr, ip, named(rows), None, max(at for at, _ in rows), None


def pair(device):
    return lower(device["hwaddr"]), device["ip"]


def audit(t):
    repeated = lambda values: sum(n > 1 for v, n in Counter(values).items() if v is not None)
    codes = [r["status_id"] for r in t.read("status_codes")]
    kinds = {None, "IoT", "Human Device", "Infrastructure"}
    return {
        "logs_id_null": sum(r["id"] is None for r in t.raw_logs),
        "logs_id_repeated": repeated(r["id"] for r in t.raw_logs),
        "logs_status_unknown": sum(r["status"] is not None and r["status"] not in codes for r in t.raw_logs),
        "status_id_null": codes.count(None),
        "status_id_repeated": repeated(codes),
        "devices_id_null": sum(d["id"] is None for d in t.devices),
        "devices_id_repeated": repeated(d["id"] for d in t.devices),
        "devices_pair_repeated": repeated((d["hwaddr"], d["ip"]) for d in t.devices),
        "devices_type_invalid": sum(d["device_type"] not in kinds for d in t.devices),
        "devices_ip_repeated": repeated(d["ip"] for d in t.devices),
    }.items()


def rejected(t):
    rows = {(*r.values(), "unknown_status") for r in t.raw_logs if r["status"] is not None and r["status"] not in t.results}
    return rows


EXPECTED = {
    domains.clean_domains: lambda t: [(d, clean(d)) for d in {r["domain"] for r in t.logs} - {None}],
    domains.domain_categories: lambda t: [(d, rule(d, DOMAIN_RULES)) for d in {clean(r["domain"]) for r in t.logs} - {None}],
    domains.device_groups: lambda t: [(n, rule(n, DEVICE_RULES)) for n in {d["friendly_name"] for d in t.devices}],
    domains.domain_stats: per_domain,
    domains.domain_span: domain_span,
    domains.domain_hourly: domain_hourly,
    domains.domain_daily_counts: lambda t: [
        (*k, n) for k, n in Counter((r["at"].date(), r["domain"]) for r in t.view if r["device"] == PRINTER).items()
    ],
    domains.new_destinations: lambda t: [
        (*k, min(at), len(at)) for k, at in pairs(t).items() if min(at).date() >= dt.date(2026, 3, 15)
    ],
    domains.rare_domain_bursts: lambda t: [
        (*k, len(at), days, min(at), max(at))
        for k, at in pairs(t).items()
        if (days := len({a.date() for a in at})) <= 2 and len(at) >= 100
    ],
    domains.client_fingerprint: client_fingerprint,
    domains.unregistered_clients: unregistered_clients,
    domains.heavy_hitter_domains: heavy_hitters,
    places.resolve_domains: lambda t: [(d, t.address(d)) for d in {clean(r["domain"]) for r in t.logs} - {None}],
    places.geolocate_addresses: lambda t: [(ip, *t.place(ip)) for ip in {r["ip"] for r in t.read("resolutions")} - {None}],
    places.domain_locations: domain_locations,
    places.domain_markers: domain_markers,
    places.device_destinations: lambda t: t.destinations(),
    places.destination_markers: destination_markers,
    places.location_overlap: location_overlap,
    places.location_overlap_counts: lambda t: Counter(r[0] for r in location_overlap(t)).items(),
    places.lookup_coverage: lookup_coverage,
    places.address_validation: address_validation,
    anomalies.iterative_anomaly_refinement: refinement,
    statistics.baseline_shift: baseline_shift,
    statistics.day_group_uplift: day_group_uplift,
    maintenance.label_devices: lambda t: with_changed(
        t, "friendly_name", {r["ip"]: r["friendly_name"] for r in t.read("device_labels")}
    ),
    maintenance.classify_devices: lambda t: with_changed(t, "device_type", classes(t)),
    maintenance.upsert_network_devices: upserted,
    maintenance.stream_device_upsert: upserted,
    maintenance.audit_constraints: audit,
    maintenance.quarantine_invalid_logs: rejected,
    maintenance.write_partitioned_logs: lambda t: [
        (*r.values(), dt.datetime.fromtimestamp(r["timestamp"], dt.timezone.utc).date()) for r in t.logs
    ],
    maintenance.export_dashboard_tables: lambda t: [(d, str(hour), n) for (d, hour), n in t.hourly().items()],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_plain_python(spark, t, odd_dir, job):
    got = sorted(rows_of_spark(job(spark, odd_dir)), key=_key)
    want = sorted((tuple(map(_norm, row)) for row in EXPECTED[job](t)), key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=2e-6), (a, b)


def test_sketches_are_close(spark, t, odd_dir):
    names = defaultdict(set)
    for r in t.view:
        names[r["device"]].add(r["domain"])
    for r in statistics.approx_distinct_domains(spark, odd_dir).collect():
        true = len(names.pop(r["device"]) - {None})
        assert abs(r["distinct_domains_est"] - true) <= max(1, 0.05 * true)
    assert not names
    days = defaultdict(list)
    for (device, _), n in t.daily(t.view).items():
        days[device].append(n)
    for r in statistics.approx_daily_quantiles(spark, odd_dir).collect():
        counts = sorted(days.pop(r["device"]))
        assert r["days"] == len(counts)
        for value, share in ((r["p50"], 0.5), (r["p95"], 0.95)):
            assert sum(n < value for n in counts) <= share * len(counts) <= sum(n <= value for n in counts)
    assert not days


def test_uniformity_of_known_counts(spark):
    rows = [("a", n) for n in (10, 20, 30)] + [("b", n) for n in (5, 5, 6, 4, 5)] + [("c", 9), (None, 4)]
    out = {r["device"]: tuple(r)[1:] for r in uniformity_test(spark.createDataFrame(rows, "device string, num_queries long"), ()).collect()}
    # With an even number of degrees of freedom 2k, p is exp(-x) times the first k terms of exp(x), at half of chi-square.
    assert out["a"] == pytest.approx((10, 2, math.exp(-5)))
    assert out["b"] == pytest.approx((0.4, 4, math.exp(-0.2) * 1.2))
    assert out["c"] == (0, 0, None) and len(out) == 3
