"""Packing documents into fixed-length training sequences with a grouping genetic algorithm.

Whole documents stay whole; only those longer than a sequence are cut.
Pieces are dealt by hash into shards of bounded size. Several islands breed
packings of the same shard: a child takes whole well-filled sequences from
one parent, keeps what it can of the other, and best-fits the documents
that lost their place. Between epochs each island sends its best packing to
the next one. Only piece keys and lengths travel, never tokens.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.llm.tokens import word_ids

SEQUENCE_TOKENS = 2048
#: Pieces in a shard, islands per shard, epochs between which elites migrate,
#: packings per island and children bred in an epoch.
SHARD_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 3
CHILDREN = 12

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, vocabulary: str | None = None
) -> DataFrame:
    """Each document's token ids, ended by ``end_id`` and cut only where they exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ids are little-endian
    unsigned 32-bit numbers. A null or empty text is one piece holding the end
    id. Other columns of ``documents`` are ignored; repeated rows each give
    their own pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        words = word_ids(vocabulary)
        for doc_id, text in rows:
            ids = (words.ids(text) if text else b"") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                yield doc_id, piece, at // 4, len(part) // 4, part
        words.clear()

    return map_rows(documents.select("doc_id", "text"), cut, PIECES)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 7) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as found.

    ``pieces`` needs a ``length`` column; every other column is carried along.
    Pieces of a sequence lie side by side from offset 0. A piece that fills a
    sequence, or exceeds it, gets one to itself. A null or negative length
    counts as 0. An empty table gives an empty result.
    """
    held = pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id()).checkpoint()
    size = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("int")
    small = held.where(size < capacity).select("__piece", size.alias("_size"))
    shards = -(-small.count() // SHARD_PIECES) or 1
    state = (
        small.groupBy(F.pmod(F.xxhash64("__piece"), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("__piece", "_size"))).alias("items"))
        .select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("items.__piece").alias("keys"),
            F.col("items._size").alias("sizes"),
            F.expr("array(cast(null as binary))").alias("elites"),
        )
        .repartition(shards * ISLANDS, "shard", "island")
    )
    schema = "shard long, island int, keys array<long>, sizes array<int>, elites array<binary>, bins int, fill double"
    for epoch in range(EPOCHS):
        bred = map_rows(state, _breeder(capacity, seed + epoch), schema)
        ring = Window.partitionBy("shard").orderBy("island")
        last = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        guest = F.coalesce(F.lag(F.col("elites")[0]).over(ring), F.last(F.col("elites")[0]).over(last))
        state = bred.select("shard", "island", "keys", "sizes", F.array_append("elites", guest).alias("elites"))
    best = bred.groupBy("shard").agg(
        F.min_by(F.struct("keys", "sizes", F.col("elites")[0].alias("elite")), F.struct("bins", -F.col("fill"), "island")).alias("b")
    )
    placed = map_rows(
        best.select("shard", "b.keys", "b.sizes", "b.elite"), _places, "__piece long, sequence_id long, offset long"
    )
    alone = held.where(size >= capacity).select("*", (-1 - F.col("__piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return held.join(placed, "__piece").unionByName(alone).drop("__piece")


def _breeder(capacity: int, seed: int):
    """One epoch on each island: the packings it holds are bred and the best are kept."""

    def breed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, island, keys, sizes, elites in rows:
            rng = random.Random(f"{seed} {shard} {island}")
            rated = lambda packing: (_worth(packing, sizes, capacity), packing)
            packings = sorted((rated(_groups(e)) for e in elites if e), key=itemgetter(0))
            least = -(-sum(sizes) // capacity)
            while len(packings) < POPULATION and (not packings or packings[0][0][0] > least):
                packings.append(rated(best_fit([], range(len(sizes)), sizes, capacity, rng if packings or island else None)))
                packings.sort(key=itemgetter(0))
            for _ in range(CHILDREN):
                if packings[0][0][0] <= least:
                    break
                (_, first), (_, second) = rng.sample(packings, 2)
                packings.append(rated(cross(first, second, sizes, capacity, rng)))
                packings.sort(key=itemgetter(0))
                del packings[POPULATION:]
            bins, fill = packings[0][0]
            yield shard, island, keys, sizes, [_numbers(p, len(sizes)) for _, p in packings], bins, -fill

    return breed


def cross(first: list, second: list, sizes: list, capacity: int, rng: random.Random) -> list:
    """A child of two packings.

    A random half of ``second``'s sequences that are filled to the last
    hundredth go in whole. Sequences of ``first`` that hold none of those
    pieces stay, except a few of the emptiest, and every piece without a place
    is best-fitted.
    """
    fills = [sum(sizes[i] for i in group) for group in second]
    child = [group for group, fill in zip(second, fills) if fill >= 0.99 * capacity and rng.random() < 0.5]
    taken = {i for group in child for i in group}
    loose: list[int] = []
    kept = []
    for group in first:
        if taken.isdisjoint(group):
            kept.append(group)
        else:
            loose += [i for i in group if i not in taken]
    kept.sort(key=lambda group: sum(sizes[i] for i in group))
    opened = min(len(kept), 2 + len(kept) // 50)
    loose += [i for group in kept[:opened] for i in group]
    return best_fit(child + kept[opened:], loose, sizes, capacity, rng)


def best_fit(groups: list, items, sizes: list, capacity: int, rng: random.Random | None = None) -> list:
    """``groups`` with ``items`` added, longest first, each where the least room remains.

    With ``rng`` the order is disturbed a little, so that packings differ.
    """
    groups = [list(g) for g in groups]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some group has exactly r free
    for at, group in enumerate(groups):
        room = capacity - sum(sizes[i] for i in group)
        by_room[room].append(at)
        rooms |= 1 << room
    order = (lambda i: -sizes[i]) if rng is None else (lambda i: -sizes[i] * rng.uniform(0.9, 1.1))
    for i in sorted(items, key=order):
        fits = rooms >> sizes[i]
        if fits:
            room = sizes[i] + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            groups[at].append(i)
        else:
            at, room = len(groups), capacity
            groups.append([i])
        by_room[room - sizes[i]].append(at)
        rooms |= 1 << (room - sizes[i])
    return groups


def _worth(packing: list, sizes: list, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then the more unevenly filled: room in one place can be used."""
    return len(packing), -sum((sum(sizes[i] for i in group) / capacity) ** 2 for group in packing)


def _numbers(packing: list, count: int) -> bytes:
    """A packing as the sequence number of each item, in four bytes."""
    out = [0] * count
    for number, group in enumerate(packing):
        for i in group:
            out[i] = number
    return b"".join(n.to_bytes(4, "little") for n in out)


def _groups(numbers: bytes) -> list:
    groups: dict[int, list[int]] = {}
    for i in range(len(numbers) // 4):
        groups.setdefault(int.from_bytes(numbers[4 * i : 4 * i + 4], "little"), []).append(i)
    return list(groups.values())


def _places(rows: Iterator[tuple]) -> Iterator[tuple]:
    for shard, keys, sizes, elite in rows:
        for number, group in enumerate(_groups(elite)):
            offset = 0
            for i in group:
                yield keys[i], (shard << 32) + number, offset
                offset += sizes[i]
