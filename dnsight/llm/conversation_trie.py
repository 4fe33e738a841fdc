"""The trie of conversation prefixes: what conversations share from their first turn on.

Turns are taken in blocks of a fixed number. A block's digest stands for all turns
up to its end, so conversations are first grouped by whole blocks. Where all that
come from one block go on to the same next one, the turns between are known to be
shared alike. Only where they part is a block opened and grouped turn by turn.

A node belongs to its smallest member. That member then owns all nodes below it on
its path, so each conversation owns one unbroken run of nodes. Sums over a subtree
are thus sums over its members of what each owns, less what lies above the node:
two aggregations at any depth, rather than one for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.sources.tables import run_dir

BLOCK_TURNS = 4
#: Conversations with ids in the same range of this length are written into one piece of a node's list.
ID_RANGE = 1 << 16
ROOT = bytes(16)

_BLOCK = """conv_id long, above binary, below binary, depth long, last boolean,
    turns array<struct<key: binary, bytes: long>>"""


def _digest(above: bytes, role: str, text: str) -> tuple[bytes, int]:
    role, text = role.encode(), text.encode()
    return xxhash.xxh3_128_digest(above + len(role).to_bytes(8, "little") + role + text), len(text)


def turn_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Blocks of the turns ``conv_id, role, text``, which come sorted; only one block is held."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        above = key = ROOT
        depth, held = 0, []
        for _, role, text in turns:
            if len(held) == BLOCK_TURNS:
                yield conv_id, above, key, depth, False, held
                above, depth, held = key, depth + BLOCK_TURNS, []
            key, size = _digest(key, role or "", text or "")
            held.append((key, size))
        yield conv_id, above, key, depth, True, held


def _by_turn(blocks: DataFrame, sums: list[Column]) -> DataFrame:
    """Groups of equal ``blocks`` as nodes; the turns of those that part are grouped anew."""
    turns = blocks.select("*", F.posexplode("turns").alias("at", "turn")).select(
        "parted",
        F.col("turn.key").alias("key"),
        F.when(F.col("at") == 0, F.col("above")).otherwise(F.expr("turns[at - 1].key")).alias("parent"),
        (F.col("depth") + F.col("at") + 1).alias("depth"),
        F.col("turn.bytes").alias("bytes"),
        *blocks.columns[blocks.columns.index("parted") + 1 :],
    )
    parted = turns.where("parted").groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "bytes")), *sums
    )
    return turns.where("not parted").drop("parted").unionByName(parted)


def _lists(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of the ids of each node's last turns, ascending.

    Ids are joined in pieces of bounded length first. A node at which very many
    conversations end is then read piece by piece and never held.
    """
    pieces = (
        ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "piece")
        .select("key", "ids")
    )

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, of_key in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(of_key)[1].encode())
            for _, ids in of_key:
                digest.update(b"," + ids.encode())
            yield key, digest.hexdigest()

    return map_rows(pieces, hashed, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` may name further
    ids, in a column ``conv_id``; those without turns belong to the root alone.
    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (the
    bytes of last texts that a cache of prefixes spares its subtree) and
    ``ends_sha256`` (a digest of the ids of the members that end there).

    A null turn comes first, and turns that share a number are ordered by role and
    text. A null role or text counts as empty. Rows without ``conv_id`` are left
    out. A table without conversations has no nodes, not even a root.
    """
    spark = turns.sparkSession
    out_dir = out_dir or run_dir(spark, "prefix_trie")
    ordered = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    map_rows(ordered, turn_blocks, _BLOCK).write.parquet(f"{out_dir}/blocks")
    blocks = spark.read.parquet(f"{out_dir}/blocks")
    members = blocks.where("last").select("conv_id", F.col("below").alias("key"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = named.join(members, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("key"))
        members = members.unionByName(silent)

    smallest, count = F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    shared = blocks.groupBy("above", "below").agg(F.first("depth").alias("depth"), F.first("turns").alias("turns"), smallest, count)
    parted = shared.groupBy("above").agg((F.count(F.lit(1)) > 1).alias("parted"))
    shared.join(parted, "above").select("above", "below", "depth", "turns", "parted", "conv_id", "n_convs").write.parquet(
        f"{out_dir}/shared"
    )
    shared = spark.read.parquet(f"{out_dir}/shared")
    root = members.agg(smallest, count).where("n_convs > 0").select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs",
    )
    nodes = _by_turn(shared, [smallest, F.sum("n_convs").alias("n_convs")]).unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    owned = {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}
    nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).withColumns(
        owned
    ).withColumns({f"{c}_above": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in owned}).write.parquet(f"{out_dir}/nodes")
    nodes = spark.read.parquet(f"{out_dir}/nodes")

    of_members = [F.sum(c).alias(c) for c in owned]
    chains = nodes.groupBy("conv_id").agg(*of_members)
    summed = blocks.join(chains, "conv_id").groupBy("above", "below").agg(*of_members)
    below = _by_turn(shared.drop("conv_id", "n_convs").join(summed, ["above", "below"]), of_members)
    below = below.select("key", *owned).unionByName(chains.agg(*of_members).select(F.lit(ROOT).alias("key"), *owned))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop(*owned)
        .join(below, "key")
        .join(parents, "parent", "left")
        .join(_lists(members), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves") - F.col("leaves_above")).alias("n_leaves"),
            (F.col("saved") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
