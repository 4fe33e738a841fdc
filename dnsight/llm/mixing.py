"""Mixing sources to target weights by hierarchical budgeting.

A token budget runs down a tree (domain, language, source). At each node it is
split over the children by weight; a child that can't fill its share gives the
rest to its siblings, and only what all of them can't take is lost to the
parent's siblings. Each leaf then takes a prefix of its documents in a seeded
order, going through whole epochs first where its budget allows more.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.llm.tokens import word_ids

#: Parts of a leaf's order whose sizes are summed before any document is ranked.
ORDER_PARTS = 1 << 16


def count_tokens(documents: DataFrame, columns: Sequence[str], vocabulary: str | None = None) -> DataFrame:
    """``columns`` of each row and ``n_tokens`` of its whole text; null and empty texts have none."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        words = word_ids(vocabulary)
        for *row, text in rows:
            yield (*row, words.count(text) if text else 0)
        words.clear()

    chosen = documents.select(*columns, F.col("text").alias("_text"))
    return map_rows(chosen, count, documents.select(*columns).schema.add("n_tokens", "long"))


def split_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``nodes`` with ``share``: the ``budget`` of their parent, split by ``weight`` up to each ``room``.

    Children are taken by how soon they fill up. One is full if even an equal
    rate per weight over all that follow would exceed its room; the others
    share what is left at one common rate.
    """
    siblings = Window.partitionBy(*parent)
    fill = siblings.orderBy(F.try_divide("room", "weight").asc_nulls_last(), *[c for c in nodes.columns if c.startswith("level_")])
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = F.try_divide(F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.sum("weight").over(rest))
    rated = nodes.withColumn("_rate", F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0)))
    full = F.col("room") <= F.col("_rate") * F.col("weight")
    common = F.max(F.when(~full, F.col("_rate"))).over(siblings)
    return rated.withColumn("share", F.when(full, F.col("room")).otherwise(common * F.col("weight"))).drop("_rate")


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float] | None = None,
    tokens: int | None = None,
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 11,
    vocabulary: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Per row, how often the mixture takes it: ``doc_id``, the levels, ``n_tokens`` and ``copies``.

    ``levels`` names the tree's levels from the top with a column for each; a
    null value is a node like any other. ``weights`` gives a node, as the tuple
    of values from the top, its weight among its siblings (1 if not listed, 0
    to leave it out). The budget is ``tokens`` or else ``share`` of all tokens.
    A document is taken at most ``epochs`` times and a leaf never exceeds its
    budget. Documents without tokens are taken where their place in the order
    is. The order depends on ``seed``, id and text size only; rows that repeat
    an id are told apart by row. Every row is returned, with 0 copies if left out,
    and with the columns of ``documents`` that ``carried`` names.
    """
    names = list(levels)
    keys = [f"level_{at}" for at in range(len(names))]
    row = documents.select("doc_id", "text", *carried, *(column.cast("string").alias(key) for key, column in zip(keys, levels.values())))
    counted = count_tokens(row, ["doc_id", *carried, *keys], vocabulary).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    plain = counted.withColumns({key: F.coalesce(key, F.lit("\0")) for key in keys})

    leaves = plain.groupBy(keys).agg(F.sum("n_tokens").cast("double").alias("size"))
    listed = {tuple("\0" if v is None else v for v in node): w for node, w in (weights or {}).items()}
    budget = F.lit(float(tokens)) if tokens is not None else F.sum("size").over(Window.partitionBy()) * share
    tree = leaves.withColumn("room", F.col("size") * epochs).withColumn("share", F.least(budget, F.sum("room").over(Window.partitionBy())))
    for depth in range(1, len(keys) + 1):
        here, parent = keys[:depth], keys[: depth - 1]
        nodes = tree.groupBy(here).agg(F.sum("room").alias("room"), F.first("share").alias("budget"))
        nodes = split_budget(nodes.withColumn("weight", _weight(here, listed)), parent)
        tree = tree.drop("share").join(nodes.select(*here, "share"), here)

    whole = F.floor(F.try_divide("share", "size") + 1e-12)
    tree = tree.select(
        *keys,
        F.least(F.coalesce(whole, F.lit(epochs)), F.lit(epochs)).cast("int").alias("whole"),
        F.greatest(F.col("share") - F.coalesce(whole, F.lit(0)) * F.col("size"), F.lit(0.0)).alias("left"),
    )
    drawn = F.xxhash64(F.lit(seed), "whole", F.coalesce("doc_id", "_row"), "n_tokens")
    placed = plain.join(tree.checkpoint(), keys).withColumn("_draw", drawn)
    placed = placed.withColumn("_part", F.shiftrightunsigned("_draw", 64 - ORDER_PARTS.bit_length() + 1))
    parts = placed.groupBy(*keys, "left", "_part").agg(F.sum("n_tokens").alias("_tokens"))
    ordered = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("_up_to", F.sum("_tokens").over(ordered)).where(F.col("_up_to") > F.col("left") + 1e-6)
    end = parts.groupBy(*keys).agg(F.min(F.struct("_part", (F.col("_up_to") - F.col("_tokens")).alias("before"))).alias("_end"))
    # Documents before the part in which their leaf's budget ends are taken, those after it
    # aren't, and only those in it are ranked.
    placed = placed.join(end.checkpoint(), keys, "left")
    ends_here = F.coalesce(F.col("_part") == F.col("_end._part"), F.lit(False))
    within = Window.partitionBy(*keys).orderBy("_draw", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = F.col("_end.before") + F.sum("n_tokens").over(within)
    ranked = placed.where(ends_here).withColumn("_taken", up_to <= F.col("left") + 1e-6)
    others = placed.where(~ends_here).withColumn("_taken", F.coalesce(F.col("_part") < F.col("_end._part"), F.lit(True)))
    copies = F.col("whole") + F.col("_taken").cast("int")
    return others.unionByName(ranked).withColumn("copies", F.least(copies, F.lit(epochs))).select(
        "doc_id",
        *(F.when(F.col(key) != "\0", F.col(key)).alias(name) for key, name in zip(keys, names)),
        "n_tokens",
        "copies",
        *carried,
    )


def _weight(keys: list[str], listed: Mapping[tuple, float]) -> Column:
    """The listed weight of the node that ``keys`` name, or 1."""
    known = {node: float(w) for node, w in listed.items() if len(node) == len(keys)}
    if not known:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(v) for node, w in known.items() for v in ("\1".join(node), w)))
    return F.coalesce(table[F.concat_ws("\1", *keys)], F.lit(1.0))
