"""Packing: pieces against the tokenizer itself, placements against the rules of a packing."""

from __future__ import annotations

import os
import random
from array import array

from tokenizers import Tokenizer

from dnsight.llm.packing import best_fit, cross, pack, token_pieces
from dnsight.llm.tokens import vocabulary_path, word_ids

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "Line\nbreak\tand\ttab", "It's 12,345.67 — naïve café ÉTÉ!", "ΌΣΟΣ Σ ΣΑΣ", "İstanbul I",
    "été Å Å", "a<|endoftext|>b", "\x1c\x1d mixed space　", "!!!???...", "日本語 テスト", "x" * 5000, "word. Word, WORD; ok?",
]


def test_word_cache_gives_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path(None))
    words = word_ids()
    for text in ODD_TEXTS[1:]:
        want = array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        assert words.ids(text) == want, text
        assert words.count(text) == len(want) // 4


def test_pieces_cover_each_document(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "  two  spaces ", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = [tuple(r) for r in token_pieces(documents, capacity=16).collect()]
    tokenizer = Tokenizer.from_file(vocabulary_path(None))
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 16)):
            part = ids[at : at + 16]
            want.append((doc_id, piece, at, len(part), array("I", part).tobytes()))
    key = lambda r: tuple((v is not None, v or 0) for v in r[:2])
    assert sorted(got, key=key) == sorted(want, key=key)


def check_packing(rows, capacity):
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], max(r["length"] or 0, 0)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity or len(places) == 1
    return len(sequences)


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 700) for _ in range(900)] + [1000, 1000, 1500, 0, None, -4]
    rows = [(i, length, 5, "kept") for i, length in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset long, sequence_id string")
    got = pack(pieces, capacity=1000).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(lengths)))
    used = check_packing(got, 1000)
    least = -(-sum(n for n in lengths if n and 0 < n < 1000) // 1000) + 3
    assert used <= least + 1


def test_empty_table_packs_to_nothing(spark):
    pieces = spark.createDataFrame([], "doc_id long, length long")
    assert pack(pieces).collect() == []


def test_crossover_keeps_every_piece_once():
    rng = random.Random(2)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    first, second = (best_fit([], range(300), sizes, 100, rng) for _ in range(2))
    child = cross(first, second, sizes, 100, rng)
    assert sorted(i for group in child for i in group) == list(range(300))
    assert all(sum(sizes[i] for i in group) <= 100 for group in child)


def test_breeding_beats_plain_best_fit(spark):
    """Lengths made of 40 triples that fill a sequence each: hard for one pass of best fit."""
    rng = random.Random(1)
    lengths = []
    for _ in range(40):
        a = rng.randint(26, 44)
        b = rng.randint(26, 70 - a) if a < 44 else 26
        lengths += [a, b, 100 - a - b]
    rng.shuffle(lengths)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").coalesce(1)
    assert check_packing(pack(pieces, capacity=100).collect(), 100) < len(best_fit([], range(120), lengths, 100))
