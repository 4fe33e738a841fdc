"""How the tokens of one vocabulary correspond to those of another, over whole texts.

Both vocabularies cut the same bytes. Where a token of each ends at the same
byte, a group of tokens ends: within it the two cuts differ, across it nothing
does. The common ends are found by a galloping intersection of the two lists of
ends, and two tokens are linked if they share a group.

How many documents hold a link is counted over the whole corpus. Texts are
aligned in blocks that list each of their links once, so that the counts are
gathered and handed back for each block rather than for each document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.sources.tables import run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: How a byte-level vocabulary splits a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that are aligned as one block, in characters and in documents.
BLOCK_CHARS = 16 << 20
BLOCK_TEXTS = 20_000
#: Longer texts are encoded in parts, cut where both vocabularies end a token.
PART_CHARS = 1 << 18
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Ends that are looked up at once in the longer list.
STRIDE = 4096
#: Pairs of a group that are written out; the tokens of larger groups are counted first.
WRITTEN_PAIRS = 1 << 16
#: Characters of words whose tokens are kept before the cache starts anew, about 100 MB.
KEPT_CHARS = 3 << 20


class Unaligned(ValueError):
    """The pieces of a text don't spell its bytes."""


class Vocabularies:
    """A byte-level vocabulary and one of pieces, which puts a space before each text.

    Both start a new token at a single space between two words, so the tokens of a
    text are those of its words in turn. Only words that weren't met before are
    encoded, all those of a text at once.
    """

    def __init__(self, folder: str):
        self.encoding, self.sizes_a = _byte_vocabulary(os.path.join(folder, BYTE_VOCABULARY))
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.spelled = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.sizes_b = np.array([len(x) for x in self.spelled], np.int64)
        self.clear()

    def clear(self) -> None:
        self.kept_a: dict[str, bytes] = {}
        self.kept_b: dict[str, bytes] = {}
        self.kept_chars = 0

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and ``text`` in each vocabulary."""
        if self.kept_chars > KEPT_CHARS:
            self.clear()
        words = text.split(" ")
        new = [word for word in set(words) if word not in self.kept_a]
        if not self.by_word or any(not w or w[0].isspace() or w[-1].isspace() for w in new):
            return self._encode(text)
        if new:
            self._keep(new)
        a, b = (b"".join(map(kept.__getitem__, words)) for kept in (self.kept_a, self.kept_b))
        return np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        b = self.model.encode(text, num_threads=1)
        if b"".join([self.spelled[i] for i in b]) != b" " + text.encode():
            raise Unaligned(text[:40])
        return np.array(self.encoding.encode_ordinary(" " + text), np.uint32), np.array(b, np.uint32)

    def _keep(self, words: list[str]) -> None:
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        text = " ".join(words)
        for ids, sizes, kept in zip(self._encode(text), (self.sizes_a, self.sizes_b), (self.kept_a, self.kept_b)):
            cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4).tolist()
            of_words = ids.tobytes()
            kept.update(zip(words, [of_words[at:end] for at, end in zip([0, *cuts], cuts)]))
        self.kept_chars += len(text)


def _byte_vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a byte-level vocabulary file, and each id's number of bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = json.loads(Path(path).read_text("utf-8"))
    special = {token["id"] for token in entries["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): at for token, at in entries["model"]["vocab"].items() if at not in special
    }
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[[*ranks.values()]] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


@lru_cache(maxsize=1)
def vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies, from ``folder`` or from the one that TOKENIZER_DIR names on this machine."""
    return Vocabularies(folder or os.environ["TOKENIZER_DIR"])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in each of two ascending lists of the values that both hold.

    The shorter list drives: for each stretch of it, the window of the longer one is
    doubled until it reaches past the stretch, and a binary search places every value in it.
    """
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found, low = [], 0
    for at in range(0, len(a), STRIDE):
        part = a[at : at + STRIDE]
        width = len(part)
        while low + width < len(b) and b[low + width - 1] < part[-1]:
            width *= 2
        window = b[low : low + width]
        where = np.searchsorted(window, part)
        hit = np.flatnonzero(window[np.minimum(where, len(window) - 1)] == part) if len(window) else []
        found.append((at + np.asarray(hit, np.int64), low + where[hit]))
        low += int(where[-1])
    mine, theirs = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
    return np.concatenate(mine), np.concatenate(theirs)


class Groups(NamedTuple):
    """Two token lists cut at their common ends: each group's last token and number of tokens."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray


def cut_groups(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Groups:
    last_a, last_b = common_ends(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
    return Groups(a, b, last_a, last_b, np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1))


def links(groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs, as ``a << 32 | b``, and how often each is linked."""
    many = groups.size_a * groups.size_b > WRITTEN_PAIRS
    partners = np.repeat(np.where(many, 0, groups.size_b), groups.size_a)
    first = np.repeat(groups.last_b - groups.size_b + 1, groups.size_a)
    skipped = np.cumsum(partners) - partners
    other = np.repeat(first - skipped, partners) + np.arange(int(partners.sum()))
    pairs, times = np.unique(np.repeat(groups.a.astype(np.int64) << 32, partners) | groups.b[other], return_counts=True)
    for k in np.flatnonzero(many):
        of_a, of_b = (
            np.unique(ids[last[k] - size[k] + 1 : last[k] + 1], return_counts=True)
            for ids, last, size in ((groups.a, groups.last_a, groups.size_a), (groups.b, groups.last_b, groups.size_b))
        )
        pairs = np.concatenate([pairs, (of_a[0].astype(np.int64)[:, None] << 32 | of_b[0]).ravel()])
        times = np.concatenate([times, (of_a[1][:, None] * of_b[1]).ravel()])
    return _summed(pairs, times) if many.any() else (pairs, times)


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, at, times)
    return found, total


class Writer:
    """Groups as text, ``a1,a2|b1;a3|b2``, from tables of every id with the mark that follows it."""

    def __init__(self, size_a: int, size_b: int):
        self.of_a, self.of_b = (
            np.array([[f"{i}{mark}" for i in range(size)] for mark in marks], "S")
            for size, marks in ((size_a, ",|"), (size_b, ",;"))
        )

    def text(self, groups: Groups) -> bytes:
        ends_a, ends_b = np.zeros(len(groups.a), np.int8), np.zeros(len(groups.b), np.int8)
        ends_a[groups.last_a] = ends_b[groups.last_b] = 1
        out = np.empty(len(groups.a) + len(groups.b), max(self.of_a.dtype, self.of_b.dtype, key=lambda x: x.itemsize))
        before = np.repeat(groups.last_b - groups.size_b + 1, groups.size_a)
        out[np.arange(len(groups.a)) + before] = self.of_a[ends_a, groups.a]
        out[np.arange(len(groups.b)) + np.repeat(groups.last_a + 1, groups.size_b)] = self.of_b[ends_b, groups.b]
        return out.tobytes().translate(None, b"\0")


@lru_cache(maxsize=1)
def _writer(size_a: int, size_b: int) -> Writer:
    return Writer(size_a, size_b)


def parts(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length; the single space between two of them is left out."""
    at = 0
    while len(text) - at > PART_CHARS and (cut := _CUT.search(text, at + PART_CHARS)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def align(text: str | None, folder: str | None = None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
    """Numbers of tokens of each kind, of groups and of links, a digest of the groups, and the links.

    A text that is null or empty, or whose bytes the pieces don't spell, has no tokens.
    """
    both = vocabularies(folder)
    writer = _writer(len(both.sizes_a), len(both.sizes_b))
    digest, n_a, n_b, n_groups, found, held = hashlib.sha256(), 0, 0, 0, [], b""
    try:
        for part in parts(text) if text else ():
            groups = cut_groups(*both.encode(part), both.sizes_a, both.sizes_b)
            n_a, n_b, n_groups = n_a + len(groups.a), n_b + len(groups.b), n_groups + len(groups.last_a)
            found.append(links(groups))
            digest.update(held)
            held = writer.text(groups)
    except Unaligned:
        n_a, found = 0, []
    if not n_a:
        return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
    digest.update(held[:-1])
    pairs, times = found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found)))
    return n_a, n_b, n_groups, int(times.sum()), digest.hexdigest(), pairs, times


def _block(block: int, texts: list[tuple], links_of: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
    pairs, at, holders = np.unique(
        np.concatenate([pairs for pairs, _ in links_of]), return_inverse=True, return_counts=True
    )
    times = np.concatenate([times for _, times in links_of])
    return block, texts, pairs.tolist(), holders.tolist(), at.astype(np.uint32).tobytes(), times.astype(np.uint32).tobytes()


_TEXT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCK = f"block long, texts array<struct<{_TEXT.replace(' ', ':').replace(',:', ',')}, n_pairs:long>>"
_BLOCK += ", pairs array<long>, holders array<long>, at binary, times binary"


def align_vocabularies(documents: DataFrame, folder: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per document: its tokens in both vocabularies, their groups and links, and how common the links are.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. A link's count is the number of documents that hold its
    pair of ids. ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts the links that no other pair of the same first id beats.

    Texts that are null, empty or not spelled by the pieces have zeros and an
    empty digest. Every row counts as a document, whether or not its id is null
    or repeated. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    out_dir = out_dir or run_dir(spark, "alignment")

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        number, size, texts, links_of = TaskContext.get().partitionId() << 32, 0, [], []
        for doc_id, text in rows:
            *counts, pairs, times = align(text, folder)
            texts.append((doc_id, *counts, len(pairs)))
            links_of.append((pairs, times))
            size += len(text or "")
            if size >= BLOCK_CHARS or len(texts) >= BLOCK_TEXTS:
                yield _block(number, texts, links_of)
                number, size, texts, links_of = number + 1, 0, [], []
        if texts:
            yield _block(number, texts, links_of)
        vocabularies(folder).clear()

    map_rows(documents.select("doc_id", "text"), blocks, _BLOCK).write.parquet(f"{out_dir}/blocks")
    written = spark.read.parquet(f"{out_dir}/blocks")

    counted = (
        written.select(F.inline(F.arrays_zip("pairs", "holders")))
        .groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("holders").alias("count"))
    )
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    rated = counted.select("pair", (2 * F.col("count") + (F.col("count") == most).cast("long")).alias("rated"))
    by_block = (
        written.select("block", F.explode("pairs").alias("pair"))
        .join(rated, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("pair", "rated")))["rated"].alias("rated"))
    )

    def totals(rows: Iterator[tuple]) -> Iterator[tuple]:
        for texts, at, times, rated in rows:
            rates = np.array(rated or [], np.int64)[np.frombuffer(at, np.uint32)]
            times = np.frombuffer(times, np.uint32).astype(np.int64)
            ends = np.cumsum([text["n_pairs"] for text in texts])
            best, summed = (np.concatenate([[0], np.cumsum(x * times)])[ends] for x in (rates & 1, rates >> 1))
            for text, n_best, count_sum in zip(texts, np.diff(best, prepend=0), np.diff(summed, prepend=0)):
                *counts, digest, _ = text.values()
                yield *counts, int(n_best), int(count_sum), digest

    joined = written.join(by_block, "block", "left").select("texts", "at", "times", "rated")
    return map_rows(joined, totals, _TEXT.replace("groups_sha256", "n_best long, count_sum long, groups_sha256"))
