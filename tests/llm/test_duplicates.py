"""Exact and near duplicates against brute force over small texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from dnsight.llm import exact_dedup
from dnsight.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from dnsight.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, source string, kept string"


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def exact_rows():
    rng = random.Random(4)
    texts = [None, "", "A", "a", "Ä", "ä", "ab", "abc", "ABC", "abd", "ab" * 9000, "AB" * 9000, "ab" * 8999 + "b"]
    texts += ["".join(rng.choice("aAb") for _ in range(rng.randint(0, 4))) for _ in range(400)]
    return [(i, text, "s", None) for i, text in enumerate(texts)]


@pytest.mark.parametrize("trie_bytes", [500, exact_dedup.TRIE_BYTES])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", trie_bytes)
    rows = exact_rows()
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(folded(text), []).append(doc_id)
    got = {tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(None, "x", "s", None), (None, "X", "s", None), (7, "x", "s", "k"), (7, "x", "s", "k"), (None, "lone", "s", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = exact_duplicates(documents).collect()
    assert len(got) == 5 and sorted(r.group_size for r in got) == [1, 4, 4, 4, 4]
    assert [r.doc_id for r in got if r.kept and r.group_size == 4] == [7]
    left = [tuple(r) for r in without_exact_duplicates(documents).collect()]
    assert (7, "x", "s", "k") in left and (None, "lone", "s", None) in left and left.count((7, "x", "s", "k")) == 1
    assert len(left) == 2
    assert exact_duplicates(documents.limit(0)).collect() == []


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def components(rows, words):
    sets = {i: shingle_set(text, words) for i, text, *_ in rows if i is not None}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


def near_rows():
    """Families of edited copies around the similarity limit, and odd texts."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, t) for i, t in enumerate([None, "", " \t\n", "one", "ONE", "one two", "a b c", "A b c", "a\x0bb c", "a b c d", "a b c d"])]
    for family in range(6):
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), " ".join(word() for _ in range(9000))))
    return [(i, t, "s", None) for i, t in rows]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_brute_force(spark, words):
    rows = near_rows()
    got = {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words).collect()}
    assert got == components(rows, words)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text, "s", "k"), (5, text, "s", "k"), (5, text, "s", "k"), (8, text + " more", "t", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    left = [tuple(r) for r in without_near_duplicates(documents).collect()]
    assert {r[0] for r in left} == {None, 5}
    assert near_duplicates(documents.limit(0)).collect() == []


def test_rows_that_repeat_an_id_are_dropped_one_by_one(spark):
    text = " ".join(map(str, range(50)))
    rows = [(8, text + " more", "s", None), (8, "a text of its own", "s", None), (5, text, "s", None)]
    left = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:2] for r in left) == [(5, text), (8, "a text of its own")]
