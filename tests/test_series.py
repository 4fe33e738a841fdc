"""Seasonal scores and device-type proposals on built rows."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from dnsight.functions.timeutil import epoch_second
from dnsight.operators.inference import infer_device_types
from dnsight.operators.series import seasonal_zscores


def test_routine_peaks_pass_and_spikes_are_flagged(spark):
    monday = dt.datetime(2026, 3, 2, 7)
    weeks = [monday + dt.timedelta(days=7 * i) for i in range(8)]
    rows = [("Cam", w, 400 + i % 3) for i, w in enumerate(weeks)]  # a peak every Monday at seven
    rows += [("Cam", w + dt.timedelta(hours=h), 5) for w in weeks for h in (1, 2, 3)]
    rows[5] = ("Cam", weeks[5], 900)  # the spike
    rows += [(None, w, 5) for w in weeks] + [("Lone", monday, 9)]
    scored = seasonal_zscores(spark.createDataFrame(rows, "device string, day_hour timestamp_ntz, num_queries long"))
    out = {(r["device"], r["day_hour"]): r["zscore"] for r in scored.collect()}
    assert [k for k, z in out.items() if z is not None and z >= 3] == [("Cam", weeks[5])]
    assert out[("Lone", monday)] is None and out[(None, monday)] is None
    assert out[("Cam", monday + dt.timedelta(hours=1))] == 0


def test_devices_get_the_type_of_those_that_query_alike(spark):
    """Made-up devices: sensors query one name every night, laptops many names by day."""
    logs, devices, n = [], [], 0
    for at in range(24):
        sensor = at % 2 == 0
        client = f"10.0.0.{at}"
        for day in range(4):
            for q in range(6 if sensor else 30):
                n += 1
                hour = 8 if sensor else 18 + q % 4  # 02:00 and midday in Chicago
                name = "time.example" if sensor else f"site{q}.example"
                logs.append((n, 1773000000 // 86400 * 86400 + day * 86400 + hour * 3600, name, client))
        if at < 16:
            kind = ("IoT", "Fan #1 - Porch") if sensor else ("Human Device", "Echo Dot")
            devices.append((at, client, *kind))
    logs += logs[:50]
    found = infer_device_types(
        spark.createDataFrame(logs, "id long, timestamp long, domain string, client string"),
        spark.createDataFrame(devices, "id long, ip string, device_type string, friendly_name string"),
    )
    got = {r["client"]: (r["num_queries"], r["proposed_type"]) for r in found.collect()}
    assert got == {
        f"10.0.0.{at}": (24, "IoT") if at % 2 == 0 else (120, "Human Device") for at in range(16, 24)
    }


def test_wall_clock_bounds_are_exact_away_from_clock_changes():
    zone = ZoneInfo("America/Chicago")
    local = lambda second: dt.datetime.fromtimestamp(second, zone).replace(tzinfo=None)
    for start in (dt.datetime(2026, month, day, hour) for month, day in ((3, 7), (3, 8), (3, 9), (11, 1), (11, 2)) for hour in range(24)):
        exact = epoch_second(str(start))
        if exact is None:
            assert start.date() in (dt.date(2026, 3, 8), dt.date(2026, 11, 1), dt.date(2026, 3, 7))
            continue
        for second in range(exact - 20 * 3600, exact + 20 * 3600, 1799):
            assert (local(second) >= start) == (second >= exact)
