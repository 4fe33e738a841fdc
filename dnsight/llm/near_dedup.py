"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Each hash function gives two signature values, the smallest and the largest
hash over a document's shingles, so half as many functions are evaluated.
Bands of the signature propose pairs, and only a confirmed pair links two
documents. Documents with equal shingle sets share one node, so a text
copied a million times is compared once.

Bands are searched in steps. First every document is compared with one leader
of each of its buckets, then those left outside the leader's group with one
member of that group after another, for as long as many of these pairs are links.
Each step is linear in the buckets' sizes and joins large groups of near copies.
What still shares a bucket but no group is compared in blocks of documents that
had the same leader: a task counts the common shingles of two blocks at once and
returns links only, so that no group is ever written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.llm.rows import numbered
from dnsight.operators.graph import connected_components
from dnsight.sources.tables import run_dir

#: Words in a shingle and the least similarity of a link, in hundredths.
SHINGLE_WORDS = 5
SIMILARITY = 80

#: At a similarity of 0.8, one of 40 bands of 6 values matches in all but 5 of a million pairs.
BANDS = 40
BAND_VALUES = 6

#: Members of a leader's group are tried one after another while a tenth of a step's pairs are
#: links. Fewer links are cheaper to find in blocks, which give the same groups.
LINKS_IN_STEP = 0.1

#: Bytes of shingle sets, on average, in a block that is compared at once.
BLOCK_BYTES = 4 << 20

_FUNCTIONS = BANDS * BAND_VALUES // 2
_RNG = np.random.default_rng(20240607)
_ODD = np.uint64(1)
#: Multipliers of the hash functions, of a band's values and of a shingle's words.
_HASHES = _RNG.integers(1, 2**63, _FUNCTIONS, dtype=np.uint64) * np.uint64(2) + _ODD
_IN_BAND = _RNG.integers(1, 2**63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + _ODD
_IN_SHINGLE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + _ODD


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    count = len(found) - width + 1
    total = np.full(count, width, np.uint64)
    for at in range(width):
        total += _mix(hashes[at : at + count] * _IN_SHINGLE[at])
    return np.unique(_mix(total))


def signature_bands(found: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-max signature of a shingle set."""
    least = np.full(_FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(_FUNCTIONS, np.uint64)
    for at in range(0, len(found), 1024):
        hashed = found[at : at + 1024] * _HASHES[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
        np.maximum(most, hashed.max(axis=1), out=most)
    values = np.concatenate([least, most]).reshape(BAND_VALUES, BANDS)
    return _mix((_mix(values) * _IN_BAND[:, None]).sum(axis=0, dtype=np.uint64))


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, out_dir: str | None = None
) -> DataFrame:
    """Per row: the group of documents reachable over links of at least ``similarity`` hundredths.

    Returns ``doc_id, n_shingles, component_id, kept``; the component is its
    smallest ``doc_id`` and that document is kept. Texts that are null or
    without words link with nothing. Rows with a null id link with nothing
    either and are kept; rows that repeat an id count as one document. Only
    ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    out_dir = out_dir or run_dir(spark, "near_duplicates")

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingles(text, words)
            if len(found) and doc_id is not None:
                yield doc_id, len(found), xxhash.xxh3_128_digest(found), signature_bands(found).view(np.int64).tolist()
            else:
                yield doc_id, len(found), None, None

    map_rows(
        documents.select("doc_id", "text"), sign, "doc_id long, n_shingles long, same binary, bands array<long>"
    ).write.parquet(f"{out_dir}/signatures")
    signed = spark.read.parquet(f"{out_dir}/signatures")

    nodes = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("node"))
    twins = signed.join(nodes, "same").where("doc_id != node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    entries = (
        signed.join(nodes.withColumnRenamed("node", "doc_id"), ["same", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "hash"))
        .dropDuplicates(["band", "hash", "node"])
    )
    leaders = entries.groupBy("band", "hash").agg(
        F.min(F.struct("node", "size")).alias("leader"), F.count(F.lit(1)).alias("members")
    ).where("members > 1")
    entries.join(leaders, ["band", "hash"]).select(
        "band", "hash", "node", "size", F.col("leader.node").alias("leader"), F.col("leader.size").alias("leader_size")
    ).write.parquet(f"{out_dir}/buckets")
    buckets = spark.read.parquet(f"{out_dir}/buckets")

    sets = _shingle_sets(documents, buckets.select("node").distinct(), words, f"{out_dir}/sets")
    pairs = buckets.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    linked = 100 * F.col("shared") >= similarity * F.col("joint")
    steps: list[DataFrame] = []
    grouped = None
    while True:
        _shared_counts(pairs, sets).write.parquet(f"{out_dir}/pairs_{len(steps)}")
        steps.append(spark.read.parquet(f"{out_dir}/pairs_{len(steps)}"))
        links = steps[-1].where(linked).select("a", "b")
        if grouped is not None:
            # The groups so far stand for the links that made them.
            links = links.union(grouped.select("node", "component"))
            compared, near = steps[-1].agg(F.count(F.lit(1)), F.count_if(linked)).first()
            if near <= LINKS_IN_STEP * compared:
                break
        grouped = connected_components(links, "a", "b", f"{out_dir}/groups_{len(steps)}")
        measured = reduce(DataFrame.union, steps)
        pairs = _outsiders(buckets, grouped, similarity, len(steps)).join(measured, ["a", "b"], "left_anti")
    links = links.union(twins).union(_links_in_blocks(_placed(buckets, grouped), sets, similarity))
    merged = connected_components(links, "a", "b", f"{out_dir}/groups")

    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(merged.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _placed(buckets: DataFrame, grouped: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, with their own and the leader's group."""
    homes = grouped.select(F.col("node").alias("leader"), F.col("component").alias("home"))
    placed = (
        buckets.join(grouped, "node", "left")
        .join(homes, "leader", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("home", F.coalesce("home", "leader"))
    )
    mixed = placed.where("component != home").select("band", "hash").distinct()
    return placed.join(mixed, ["band", "hash"], "left_semi")


def _outsiders(buckets: DataFrame, grouped: DataFrame, similarity: int, step: int) -> DataFrame:
    """Each document outside its bucket leader's group with one member of that group, another in each step."""
    placed = _placed(buckets, grouped)
    draw = F.xxhash64("node", "band", F.lit(step))
    members = placed.where("component = home").groupBy("band", "hash").agg(F.min_by(F.struct("node", "size"), draw).alias("member"))
    return (
        placed.where("component != home")
        .join(members, ["band", "hash"])
        .where(100 * F.least("size", "member.size") >= similarity * F.greatest("size", "member.size"))
        .select(F.least("node", "member.node").alias("a"), F.greatest("node", "member.node").alias("b"))
        .distinct()
    )


def _links_in_blocks(placed: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between groups that share a bucket, at least one for each two groups that have any.

    Of two documents in different groups one at least is outside the leader's
    group, so only such outsiders are held against the leader's other members.
    """
    members = placed.groupBy("leader", "node", "component").agg(
        F.max(F.col("component") != F.col("home")).alias("outside"), F.max("size").alias("size")
    )
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("size") * 8 / BLOCK_BYTES).alias("blocks"))
    dealt = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    a, b = (
        dealt.where(condition)
        .join(sets, "node")
        .groupBy("leader", "block", "blocks")
        .agg(*(F.collect_list(F.col(c)).alias(f"{side}_{c}") for c in ("node", "component", "shingles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumnsRenamed({"block": key, "other": other})
        .drop("blocks")
        for side, condition, key, other in (("a", "outside", "left", "right"), ("b", "true", "right", "left"))
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a_nodes, a_groups, a_sets, b_nodes, b_groups, b_sets in rows:
            found = [np.frombuffer(x, np.uint64) for x in b_sets]
            sizes = np.array([len(x) for x in found])
            values, owners = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
            order = np.argsort(values, kind="stable")
            values, owners = values[order], owners[order]
            groups, seen = np.array(b_groups), set()
            for node, group, mine in zip(a_nodes, a_groups, (np.frombuffer(x, np.uint64) for x in a_sets)):
                low, high = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
                counts = high - low
                at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owners[at], minlength=len(found))
                near = 100 * shared >= similarity * (len(mine) + sizes - shared)
                for i in np.flatnonzero(near & (groups != group)):
                    if (group, b_groups[i]) not in seen:
                        seen.add((group, b_groups[i]))
                        yield node, b_nodes[i]

    columns = [f"{side}_{c}" for side in "ab" for c in ("node", "component", "shingles")]
    return map_rows(a.join(b, ["leader", "left", "right"]).select(columns), compare, "a long, b long")


def _shingle_sets(documents: DataFrame, nodes: DataFrame, words: int, path: str) -> DataFrame:
    """The full shingle set of each of ``nodes``, written once and read by both comparisons."""

    def collect(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingles(text, words).tobytes()

    chosen = documents.select("doc_id", "text").join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    map_rows(chosen, collect, "node long, shingles binary").dropDuplicates(["node"]).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _shared_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, joint``: sizes of the intersection and union of the two shingle sets."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, of_a, of_b in rows:
            x, y = np.frombuffer(of_a, np.uint64), np.frombuffer(of_b, np.uint64)
            at = np.searchsorted(x, y)
            at[at == len(x)] = 0
            shared = int((x[at] == y).sum())
            yield a, b, shared, len(x) + len(y) - shared

    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "of_a", "of_b")
    return map_rows(both, compare, "a long, b long, shared long, joint long")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest ``doc_id`` stays. Rows that repeat an id are
    compared each by itself; rows without one all stay.
    """
    rows, number = numbered(documents)
    named = rows.where("doc_id is not null")
    groups = near_duplicates(named.select(F.col(number).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(number), "component_id").join(named.select(number, "doc_id"), number)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", number)).alias("first"))
    kept = named.join(first.select(f"first.{number}"), number, "left_semi")
    return kept.unionByName(rows.where("doc_id is null")).select(documents.columns)
