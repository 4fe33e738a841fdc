"""Token counts of a document's sections, from the tokens of the whole text.

Encoding sections one by one would count tokens that don't exist in the whole
text. Here every token's character span is joined to the section spans by
interval, and a token that crosses a boundary goes to one section by rule, so
that the counts add up to the document's tokens. The standard vocabulary never
joins characters across white space, so each distinct word is encoded once; with
any other, the whole text is encoded in one call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from dnsight.llm.batches import map_rows
from dnsight.llm.tokens import WordSpans, word_spans


def token_spans(text: str, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """The first and the next-after-last character of each token of ``text``."""
    parts = words.parts(text)
    spans = list(map(words.__getitem__, parts))
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    counts = np.fromiter(map(len, spans), np.int64, len(spans)) // 8
    within = np.frombuffer(b"".join(spans), np.uint32).reshape(-1, 2).astype(np.int64)
    within += np.repeat(np.cumsum(lengths) - lengths, counts)[:, None]
    return within[:, 0], within[:, 1]


def attribute(starts: np.ndarray, ends: np.ndarray, sections: list[tuple[int, int]]) -> np.ndarray:
    """Tokens per section; sections are in order and don't overlap.

    A token belongs to the section that holds most of its characters, to the
    earlier one if two hold as many. One that lies outside all sections
    belongs to the last section before it, or else to the first.
    """
    bounds = np.array(sections, np.int64)
    first = np.searchsorted(bounds[:, 1], starts, "right")
    last = np.searchsorted(bounds[:, 0], ends, "left") - 1
    owner = np.clip(np.minimum(first, last), 0, len(bounds) - 1)
    for token in np.flatnonzero(first < last):
        held = np.arange(first[token], last[token] + 1)
        shared = np.minimum(bounds[held, 1], ends[token]) - np.maximum(bounds[held, 0], starts[token])
        owner[token] = held[np.argmax(shared)]
    return np.bincount(owner, minlength=len(bounds))


def count_section_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, section, name, start, end, n_tokens`` for each section of each document.

    ``documents`` has ``doc_id``, ``text`` and, unless each line is to be a
    section, ``sections``: an array of name, start and end in characters.
    Sections are taken by start; one that begins before its predecessor ends is
    cut there, and one without a start or end is ignored. A document with no
    section has one without a name over its whole text. A null text is empty.
    """
    given = "sections" in documents.columns

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        words = word_spans(vocabulary)
        for doc_id, text, *rest in rows:
            text = text or ""
            named = _in_order(rest[0], len(text)) if given else _lines(text)
            starts, ends = token_spans(text, words)
            counts = attribute(starts, ends, [s[1:] for s in named])
            for at, ((name, start, end), tokens) in enumerate(zip(named, counts.tolist())):
                yield doc_id, at, name, start, end, tokens
        words.clear()

    columns = ["doc_id", "text", *(["sections"] if given else [])]
    return map_rows(
        documents.select(columns), count, "doc_id long, section int, name string, start long, end long, n_tokens long"
    )


def _lines(text: str) -> list[tuple]:
    found, at = [], 0
    for line in text.split("\n"):
        found.append((None, at, at + len(line)))
        at += len(line) + 1
    return found


def _in_order(sections: list | None, length: int) -> list[tuple]:
    found, least = [], 0
    whole = [s for s in sections or () if s and s["start"] is not None and s["end"] is not None]
    for s in sorted(whole, key=lambda s: (s["start"], s["end"])):
        start = min(max(s["start"], least), length)
        end = min(max(s["end"], start), length)
        found.append((s["name"], start, end))
        least = end
    return found or [(None, 0, length)]
