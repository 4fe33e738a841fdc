"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Fingerprints are cut into segments. If two of them differ in at most four bits
in all, then in some segment they differ in so few bits that one lies in a small
Hamming ball around the other. Each fingerprint is therefore entered in a table
under the values of its segments, looked up under the values near them, and
compared in full with what it meets there. Longer tables get longer segments with
larger balls, so that a value leads to few fingerprints at any size.

Equal fingerprints are one entry. A value that many share still costs no list of
pairs: its entries are compared in blocks, and a task returns only links that join
groups not joined before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows
from dnsight.operators.graph import connected_components
from dnsight.sources.tables import run_dir

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
SEED = 42

#: Shingles whose bits are counted at once.
COUNTED = 1 << 14
#: Entries of one segment value that are compared as one block, and comparisons made at once.
BLOCK = 4096
COMPARED = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = (ends - [len(word) + 1 for word in found]).tolist()[: len(found) - width + 1]
    ends = (ends - 1).tolist()[width - 1 :]
    hashed, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), COUNTED):
        part = [hashed(joined[start:end], SEED) for start, end in zip(starts[at : at + COUNTED], ends[at : at + COUNTED])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes())


def segments(count: int, bits: int = DIFFERING_BITS) -> list[tuple[int, int, int]]:
    """Each segment's shift, width and ball radius, for a table of ``count`` fingerprints.

    The radii, each with one added, sum to ``bits + 1``. Two fingerprints that are
    further apart than the radius in every segment hence differ in more than ``bits``.
    """
    number = min(max(round(64 / math.log2(max(count, 2))), 2), bits + 1)
    edges = [64 * i // number for i in range(number + 1)]
    return [(low, high - low, (bits + 1 + i) // number - 1) for i, (low, high) in enumerate(zip(edges, edges[1:]))]


def _entries(codes: DataFrame, cuts: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint under the values of its segments (``home``) and under the near ones.

    Of two values that differ, the one whose highest differing bit is zero looks up
    the other, so that no two fingerprints meet twice in a segment.
    """
    probes = []
    for number, (low, width, radius) in enumerate(cuts):
        for chosen in (bits for flipped in range(radius + 1) for bits in combinations(range(width), flipped)):
            flip, top = sum(1 << i for i in chosen), 1 << max(chosen) if chosen else 0
            probes.append(f"struct({number} segment, {low} low, {(1 << width) - 1}L mask, {flip}L flip, {top}L top)")
    value = F.expr("shiftrightunsigned(code, low) & mask")
    return (
        codes.select("code", F.inline(F.expr(f"array({', '.join(probes)})")))
        .where(value.bitwiseAND(F.col("top")) == 0)
        .select("code", "segment", value.bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("home"))
    )


def linked_fingerprints(codes: DataFrame, out_dir: str, bits: int = DIFFERING_BITS) -> DataFrame:
    """``a, b``: links between the distinct fingerprints ``code``, enough to join all that are connected."""
    spark = codes.sparkSession
    entries = _entries(codes, segments(codes.count(), bits))
    met = (
        entries.groupBy("segment", "value")
        .agg(F.count(F.lit(1)).alias("members"), F.min(F.when(F.col("home"), F.col("code"))).alias("leader"))
        .where("members > 1 and leader is not null")
    )
    entries.join(met, ["segment", "value"]).write.parquet(f"{out_dir}/met")
    met = spark.read.parquet(f"{out_dir}/met")

    # Those near the same leader are linked through it and needn't be compared with each other.
    near_leader = met.where(F.bit_count(F.col("code").bitwiseXOR(F.col("leader"))) <= bits)
    near_leader.groupBy("code").agg(F.min("leader").alias("star")).write.parquet(f"{out_dir}/stars")
    stars = spark.read.parquet(f"{out_dir}/stars")
    placed = met.join(stars, "code", "left").withColumn("star", F.coalesce("star", "code"))
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = (
        placed.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("code"), "blocks"))
        .groupBy("segment", "value", "blocks", "block")
        .agg(*(F.collect_list(c).alias(c) for c in ("code", "star", "home")))
    )
    # Most values are met by one block, which is compared with itself and needs no partner.
    single = dealt.where("blocks = 1 and array_min(star) != array_max(star)")
    several = dealt.where("blocks > 1")
    left = several.withColumn("right", F.explode(F.sequence("block", F.col("blocks") - 1))).withColumnRenamed("block", "left")
    right = several.withColumn("left", F.explode(F.sequence(F.lit(0).cast("long"), "block"))).withColumnRenamed("block", "right")
    sides = ("code", "star", "home")
    right = right.select("segment", "value", "left", "right", *(F.col(c).alias(f"other_{c}") for c in sides))
    pairs = left.join(right, ["segment", "value", "left", "right"]).select(*sides, *(f"other_{c}" for c in sides))
    alone = single.select(*sides, *(F.lit(None).cast(dealt.schema[c].dataType).alias(f"other_{c}") for c in sides))

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for mine in rows:
            yield from joining_links(*mine[:3], *(mine[:3] if mine[3] is None else mine[3:]), bits)

    found = map_rows(alone.unionByName(pairs), compare, "a long, b long")
    return found.union(stars.where("star != code").select("star", "code"))


def joining_links(
    codes: list[int], stars: list[int], homes: list[bool],
    other_codes: list[int], other_stars: list[int], other_homes: list[bool], bits: int,
) -> Iterator[tuple[int, int]]:
    """Links of two blocks that join different groups; the stars are the groups known before.

    Of two linked entries one at least is at home. There are fewer links than groups.
    """
    a, b = np.array(codes, np.int64), np.array(other_codes, np.int64)
    at_home, others_at_home = np.array(homes, bool), np.array(other_homes, bool)
    groups = np.unique(np.array([*stars, *other_stars], np.int64), return_inverse=True)[1]
    of_a, of_b = groups[: len(a)], groups[len(a) :]
    step = max(1, COMPARED // len(b))
    for at in range(0, len(a), step):
        some = slice(at, at + step)
        near = np.bitwise_count(a[some, None] ^ b) <= bits
        near &= (of_a[some, None] != of_b) & (at_home[some, None] | others_at_home)
        for i in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[i])
            for group, first in zip(*np.unique(of_b[linked], return_index=True)):
                mine = of_a[at + i]
                if group != mine:
                    yield int(a[at + i]), int(b[linked[first]])
                    groups[groups == group] = mine


def similar_fingerprints(
    documents: DataFrame, words: int = SHINGLE_WORDS, bits: int = DIFFERING_BITS, out_dir: str | None = None
) -> DataFrame:
    """Per row: its text's fingerprint and the group of documents reachable over links.

    Two documents are linked if their fingerprints differ in at most ``bits``
    bits. Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the group's smallest ``doc_id``.

    Texts that are null or without words have the fingerprint zero and are linked
    like any other. Rows without an id get the component of their fingerprint,
    which is null if no row of the group has an id; rows that repeat an id are
    placed each by its own text. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    out_dir = out_dir or run_dir(spark, "similar_fingerprints")

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = fingerprint(text, words)
            yield doc_id, found - (found >> 63 << 64)

    map_rows(documents.select("doc_id", "text"), sign, "doc_id long, code long").write.parquet(f"{out_dir}/signed")
    signed = spark.read.parquet(f"{out_dir}/signed")
    signed.groupBy("code").agg(F.min("doc_id").alias("first")).write.parquet(f"{out_dir}/codes")
    codes = spark.read.parquet(f"{out_dir}/codes")

    links = linked_fingerprints(codes.select("code"), out_dir, bits)
    groups = connected_components(links, "a", "b", f"{out_dir}/groups").withColumnRenamed("node", "code")
    placed = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("code", "component_id")
    return signed.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
