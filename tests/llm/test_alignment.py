"""Token alignment of two vocabularies against a plain comparison, token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from dnsight.llm import alignment
from dnsight.llm.alignment import align_vocabularies, common_ends

SCHEMA = "doc_id long, text string, n_a string, pairs string"


def texts():
    """Made-up texts with odd spaces, scripts, digits and special tokens."""
    rng = random.Random(5)
    words = ["der", "straße", "Übung", "don't", "12345", "<|endoftext|>", "<s>", "नमस्ते", "日本語テキスト", "éa", "🙂🙂", "x_y--z", "\xa0", "\t", "a\n\nb", "", ""]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "  ", "a", " a ", "\n", "has ▁ mark", "-" * 500, "word " * 40, *made, made[0], made[1]]


def expected(rows):
    """Each document's figures by definition, with the tokenizers' own encoding of whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    of_bytes = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    of_bytes.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spelled = alignment.vocabularies().spelled
    documents, count = [], Counter()
    for doc_id, text, *_ in rows:
        b = pieces.encode(text or "")
        if not text or b"".join(spelled[i] for i in b) != f" {text}".encode():
            documents.append((doc_id, None, []))
            continue
        encoded = of_bytes.encode(" " + text, add_special_tokens=False)
        a = encoded.ids
        ends_a = np.cumsum(alignment.vocabularies().sizes_a[a]).tolist()
        ends_b = np.cumsum([len(spelled[i]) for i in b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        linked = [(x, y) for of_a, of_b in groups for x in of_a for y in of_b]
        count.update(set(linked))
        documents.append((doc_id, (len(a), len(b), groups), linked))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    for doc_id, found, linked in documents:
        if found is None:
            yield doc_id, 0, 0, 0, 0, 0, 0, ""
            continue
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found[2])
        yield (
            doc_id, found[0], found[1], len(found[2]), len(linked), sum(count[p] == best[p[0]] for p in linked),
            sum(count[p] for p in linked), hashlib.sha256(text.encode()).hexdigest(),
        )


def test_alignment_matches_definition(spark):
    rows = [(i, text, "x", None) for i, text in enumerate(texts())] + [(None, "a b", "x", None), (3, "a b", "x", None)]
    got = align_vocabularies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_long_texts_and_large_groups_change_nothing(monkeypatch):
    whole = [alignment.align(text) for text in texts()]
    monkeypatch.setattr(alignment, "PART_CHARS", 5)
    monkeypatch.setattr(alignment, "WRITTEN_PAIRS", 1)
    for text, (*counts, pairs, times) in zip(texts(), whole):
        *got, got_pairs, got_times = alignment.align(text)
        assert got == counts
        assert np.array_equal(pairs, got_pairs) and np.array_equal(times, got_times)


def test_alignment_of_an_empty_table(spark):
    assert align_vocabularies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_ends_gallops_to_all_common_values(monkeypatch):
    monkeypatch.setattr(alignment, "STRIDE", 3)
    rng = random.Random(2)
    for _ in range(300):
        a, b = (np.array(sorted(rng.sample(range(1, 90), rng.randint(0, 60))), np.int64) for _ in "ab")
        mine, theirs = common_ends(a, b)
        assert a[mine].tolist() == b[theirs].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
