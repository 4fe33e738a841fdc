"""Shared-place overlap against a brute-force count, whatever the salt split."""

from __future__ import annotations

import random
from ipaddress import ip_address
from itertools import combinations

import pytest

from dnsight.operators.lookup import geolocate
from dnsight.operators.places import pairwise_location_overlap

# Made-up destinations: (device, lat, long); repeats, a NULL place and a NULL device.
ROWS = [
    ("a", 1.0, 1.0),
    ("a", 1.0, 1.0),
    ("a", 2.0, 2.0),
    ("b", 1.0, 1.0),
    ("b", None, None),
    ("c", 1.0, 1.0),
    ("c", 2.0, 2.0),
    ("c", None, None),
    ("d", 3.0, 3.0),
    (None, 1.0, 1.0),
    ("e", 1.0, 1.0),
    ("e", 2.0, 2.0),
]


def brute(rows):
    places = {}
    for d, lat, lon in rows:
        if d is not None:
            places.setdefault(d, set()).add((lat, lon))
    out = {}
    for a, b in combinations(sorted(places), 2):
        shared = len(places[a] & places[b])
        if shared:
            na, nb = len(places[a]), len(places[b])
            out[(a, b)] = (shared, na, nb, shared / (na + nb - shared))
    return out


@pytest.mark.parametrize("split", [1, 2, 3, 2000])
def test_pairwise_overlap_matches_brute_force(spark, split):
    df = spark.createDataFrame(ROWS, "device string, lat double, long double")
    got = {
        (r.device_a, r.device_b): (r.shared, r.a_places, r.b_places, r.jaccard)
        for r in pairwise_location_overlap(df, split=split).collect()
    }
    assert got == brute(ROWS)


def test_nested_blocks_give_each_address_the_innermost_place(spark):
    """Made-up blocks from /0 to /32 that nest at random, against a search of all of them."""
    rng = random.Random(6)
    blocks, pick = {}, [rng.getrandbits(32) for _ in range(12)]
    for _ in range(150):
        length = rng.choice([0, 3, 8, 12, 15, 16, 17, 20, 24, 28, 31, 32])
        blocks[length, rng.choice(pick) >> (32 - length) << (32 - length)] = f"city {len(blocks)}"
    near = [n + d for length, n in blocks for d in (-1, 0, 1, (1 << (32 - length)) - 1, 1 << (32 - length))]
    numbers = sorted({n for n in [*near, *pick, 0, 2**32 - 1] if 0 <= n < 2**32})
    for without in ((), (0,)):
        used = {k: city for k, city in blocks.items() if k[0] not in without}
        rows = [(f"{ip_address(n)}/{length}", "c", city, 1.0, None) for (length, n), city in used.items()]
        table = spark.createDataFrame(rows, "network string, country string, city string, lat double, long double")
        addresses = spark.createDataFrame([(str(ip_address(n)),) for n in numbers] + [("x",), (None,)], "target_ip string")
        got = {r.target_ip: r.city for r in geolocate(addresses, table).collect()}
        for n in numbers:
            found = [(length, city) for (length, start), city in used.items() if n >> (32 - length) == start >> (32 - length)]
            assert got[str(ip_address(n))] == (max(found)[1] if found else None)
        assert got["x"] is None and got[None] is None
