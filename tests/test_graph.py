"""Destination communities against a union-find over the same device-place edges."""

from __future__ import annotations

import os
import tempfile

from dnsight.operators.graph import connected_components, place_communities

SCHEMA = "device string, lat double, long double"


def union_find(rows) -> dict:
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_at: dict = {}
    for device, lat, lon in rows:
        if device is None:
            continue
        parent.setdefault(device, device)
        place = (lat, lon)
        if place in first_at:
            a, b = find(device), find(first_at[place])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_at[place] = device
    groups: dict = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    return {d: (min(ms), len(ms)) for ms in groups.values() for d in ms}


def test_components_match_union_find(spark):
    rows = [
        # A chain e-d-c-b-a through distinct places needs several rounds.
        ("e", 1.0, 1.0),
        ("d", 1.0, 1.0),
        ("d", 2.0, 2.0),
        ("c", 2.0, 2.0),
        ("c", 3.0, 3.0),
        ("b", 3.0, 3.0),
        ("b", 4.0, 4.0),
        ("a", 4.0, 4.0),
        # A place shared by three devices, one of them seen twice there.
        ("x", 9.0, 9.0),
        ("y", 9.0, 9.0),
        ("z", 9.0, 9.0),
        ("z", 9.0, 9.0),
        # A device alone, and a row without a device that must not link anything.
        ("solo", 5.0, 5.0),
        (None, 1.0, 1.0),
        (None, 9.0, 9.0),
    ]
    out_dir = os.path.join(tempfile.mkdtemp(prefix="communities-", dir="/tmp"), "run")
    got = {
        r["device"]: (r["component"], r["size"])
        for r in place_communities(spark.createDataFrame(rows, SCHEMA), out_dir=out_dir).collect()
    }
    assert got == union_find(rows)
    assert got["e"] == ("a", 5) and got["z"] == ("x", 3) and got["solo"] == ("solo", 1)


def test_long_chain_settles_in_few_rounds(spark):
    # Devices d000 .. d199, each sharing one place with the next.
    rows = [(f"d{i:03d}", float(p), 0.0) for i in range(200) for p in (i, i + 1)]
    out_dir = os.path.join(tempfile.mkdtemp(prefix="communities-", dir="/tmp"), "run")
    got = {
        r["device"]: (r["component"], r["size"])
        for r in place_communities(spark.createDataFrame(rows, SCHEMA), out_dir=out_dir).collect()
    }
    assert got == union_find(rows) == {f"d{i:03d}": ("d000", 200) for i in range(200)}
    rounds = [name for name in os.listdir(out_dir) if name.startswith("parents_")]
    assert len(rounds) <= 20


def test_components_ignore_null_ends_and_repeats(spark):
    edges = spark.createDataFrame(
        [(5, 3), (3, 5), (3, 9), (7, 7), (None, 1), (2, None), (8, 4)], "a long, b long"
    )
    got = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 4: 4, 8: 4}
