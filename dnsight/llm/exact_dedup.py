"""Exact duplicates found by inserting whole texts into compressed radix tries.

Two passes keep every group of copies bounded. Each task first merges the
copies among its own rows, so a text repeated a million times leaves a task
once. The remaining strings are partitioned by length and content hash and
arrive sorted; a trie then settles who owns each text, and every subtree
that the sort order has passed is written out and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.llm.rows import numbered, row_column
from dnsight.sources.tables import run_dir

#: Bytes of text that a task's first trie may hold before it is written out.
TRIE_BYTES = 24 << 20


class Terminal:
    """Where a string ends: how many rows have it, and the largest (id, row) among them."""

    __slots__ = ("best", "copies")

    def __init__(self) -> None:
        self.best: tuple = ()
        self.copies = 0

    def add(self, owner: tuple, copies: int) -> None:
        self.best = max(self.best, owner)
        self.copies += copies


class Node:
    __slots__ = ("label", "children", "terminal")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.terminal: Terminal | None = None


class Trie:
    """A radix trie over byte strings; each edge carries all bytes up to the next branch."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def terminal(self, text: bytes) -> Terminal:
        """The terminal of ``text``, inserted if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                at = len(text)
            elif text.startswith(child.label, at):
                at += len(child.label)
            else:
                shared = _shared(child.label, text, at)
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                at += shared
            node = child
        if node.terminal is None:
            node.terminal = Terminal()
        return node.terminal

    def passed(self, text: bytes) -> Iterator[Terminal]:
        """Terminals in subtrees that sort before ``text``, which are dropped from the trie."""
        node, at = self.root, 0
        while True:
            here = text[at] if at < len(text) else 256
            for first in [f for f in node.children if f < here]:
                yield from _terminals(node.children.pop(first))
            child = node.children.get(here)
            if child is None or not text.startswith(child.label, at):
                if child is not None and child.label < text[at : at + len(child.label)]:
                    yield from _terminals(node.children.pop(here))
                return
            if child.terminal is not None and at + len(child.label) < len(text):
                yield child.terminal
                child.terminal = None
            node, at = child, at + len(child.label)

    def rest(self) -> Iterator[Terminal]:
        yield from _terminals(self.root)


def _terminals(top: Node) -> Iterator[Terminal]:
    nodes = [top]
    while nodes:
        node = nodes.pop()
        if node.terminal is not None:
            yield node.terminal
        nodes += node.children.values()


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` equal ``text`` from ``at`` on, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def exact_duplicates(documents: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per row: the row that stays of its group of equal texts, and the group's size.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The
    largest ``doc_id`` stays; a null id is below every other. Rows that repeat
    an id are told apart, so exactly one row of each group is kept. Only
    ``doc_id`` and ``text`` are read, and row numbers if there are any, which
    are then returned too.
    """
    spark = documents.sparkSession
    path = f"{out_dir or run_dir(spark, 'exact_duplicates')}/rows"
    given = row_column(documents)
    number = F.col(given) if given else F.monotonically_increasing_id()
    rows = documents.select("doc_id", "text", number.alias("row"))
    map_rows(
        rows,
        _local_owners,
        "doc_id long, row long, owner long, copies long, size int, sha string, text binary",
    ).write.parquet(path)
    merged = spark.read.parquet(path)
    texts = merged.where(F.col("text").isNotNull()).select("size", "sha", "text", "doc_id", "row", "copies")
    owners = map_rows(
        texts.repartition("size", "sha").sortWithinPartitions("text").drop("size", "sha"),
        _owners,
        "owner long, keep_row long, keep_id long, group_size long",
    )
    return merged.drop("text", "copies", "size").join(owners, "owner").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        *([F.col("row").alias(given)] if given else []),
    )


def _rank(doc_id: int | None, row: int) -> tuple:
    return (doc_id is not None, doc_id or 0, row)


def _local_owners(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each row with the row that owns its text among those held together; owners carry the text."""
    trie, held, size = Trie(), [], 0
    for doc_id, text, row in rows:
        folded = (text or "").encode("utf-8", "surrogatepass").lower()
        terminal = trie.terminal(folded)
        new = terminal.copies == 0
        terminal.add((_rank(doc_id, row), row), 1)
        # The text is kept once, by the first row that has it.
        held.append((doc_id, row, terminal, folded if new else None))
        size += len(folded) if new else 100
        if size >= TRIE_BYTES:
            yield from _written(held)
            trie, held, size = Trie(), [], 0
    yield from _written(held)


def _written(held: list) -> Iterator[tuple]:
    texts = {id(terminal): (text, hashlib.sha256(text).hexdigest()) for _, _, terminal, text in held if text is not None}
    for doc_id, row, terminal, _ in held:
        text, sha = texts[id(terminal)]
        owner = terminal.best[1]
        yield doc_id, row, owner, terminal.copies, len(text), sha, text if row == owner else None


def _owners(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each local owner of a text, the owner among all rows; texts arrive in sort order."""
    trie, members = Trie(), {}

    def settled(terminals: Iterator[Terminal]) -> Iterator[tuple]:
        for terminal in terminals:
            (known, doc_id, row), _ = terminal.best
            for owner in members.pop(id(terminal)):
                yield owner, row, doc_id if known else None, terminal.copies

    for text, doc_id, row, copies in rows:
        yield from settled(trie.passed(text))
        terminal = trie.terminal(text)
        terminal.add((_rank(doc_id, row), row), copies)
        members.setdefault(id(terminal), []).append(row)
    yield from settled(trie.rest())


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    rows, number = numbered(documents)
    kept = exact_duplicates(rows).where("kept").select(number)
    return rows.join(kept, number, "left_semi").select(documents.columns)
