"""Fingerprints and their groups against plain counting and comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from dnsight.llm import simhash
from dnsight.llm.simhash import fingerprint, joining_links, segments, similar_fingerprints
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, code string, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def families():
    """Made-up texts: odd ones, and families of edited copies."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcDEFgh") for _ in range(5))
    texts = [None, "", " \t\n", "one", "ONE", "Ünter one\x0btwo", "a b c d", "a b c d a b c d a b c d", "\xa0 x"]
    for size in (30, 200, 400):
        base = [word() for _ in range(size)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    return texts


def groups(codes):
    """The smallest position reachable from each code, over links of up to four bits."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_fingerprints_match_brute_force(spark):
    texts = families()
    codes = [plain_fingerprint(t) for t in texts]
    want = {(i, f"{code:016x}", g) for i, (code, g) in enumerate(zip(codes, groups(codes)))}
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    assert {tuple(r) for r in similar_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()} == want
    assert len({g for *_, g in want}) < len(texts) - 20


@pytest.mark.parametrize("count", [10, 10**5, 10**7, 10**9])
def test_all_links_are_found_at_every_table_size(spark, monkeypatch, tmp_path, count):
    """Random codes with neighbours at one to six bits, in tables cut as for ``count`` entries."""
    monkeypatch.setattr(simhash, "segments", lambda *_: segments(count))
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = random.Random(count)
    codes = {0, 2**64 - 1}
    for _ in range(25):
        base = rng.getrandbits(64)
        codes |= {base ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 6))) for _ in range(6)}
    base = rng.getrandbits(64)
    codes = sorted(codes | {base ^ 1 << i for i in range(40)})
    signed = [c - (c >> 63 << 64) for c in codes]
    links = simhash.linked_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), str(tmp_path / "t"))
    found = links.collect()
    assert all(((a ^ b) & 2**64 - 1).bit_count() <= 4 for a, b in found)
    at = {c: i for i, c in enumerate(signed)}
    group = list(range(len(codes)))
    for a, b in found:
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    assert group == groups(codes)


def test_one_group_gives_fewer_links_than_members():
    codes = [1 << i for i in range(60)]
    found = list(joining_links(codes, codes, [True] * 60, codes, codes, [True] * 60, 4))
    assert len(found) == 59


def test_fingerprints_of_odd_rows(spark):
    rows = [(None, "x y", "a", None), (7, "X  y", "a", None), (7, "other", "a", None), (None, "alone", "a", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, similar_fingerprints(documents).collect()), key=str)
    assert got == sorted(((i, f"{fingerprint(t):016x}", None if t == "alone" else 7) for i, t, *_ in rows), key=str)
    assert similar_fingerprints(documents.where(F.lit(False))).collect() == []
