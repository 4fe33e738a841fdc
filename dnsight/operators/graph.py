"""Connected components, and the communities of devices linked through shared places.

Nodes keep a parent that is never larger than themselves. Every round a
node takes the smallest grandparent seen among its neighbours, offers it to
its old parent too, and jumps to its own grandparent. Jumping halves the
distance to the smallest node, so a chain of n nodes settles in about
log(n) rounds. Each round's parents are written to the shared folder: the
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.sources.tables import run_dir


def connected_components(edges: DataFrame, left: str, right: str, out_dir: str | None = None) -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    ``left`` and ``right`` name columns of one orderable type. Edges with a
    null end are ignored, a node linked with itself forms its own component,
    and repeated edges change nothing. Rounds go on until no parent changes.
    """
    spark = edges.sparkSession
    out_dir = out_dir or run_dir(spark, "components")
    known = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    ends = F.array(F.struct(F.col(left).alias("node"), F.col(right).alias("other")),
                   F.struct(F.col(right).alias("node"), F.col(left).alias("other")))
    known.select(F.inline(ends)).distinct().write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    parents = links.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
    rounds = 0
    while True:
        parents.write.parquet(f"{out_dir}/parents_{rounds}")
        written = spark.read.parquet(f"{out_dir}/parents_{rounds}")
        if rounds and written.where("parent < before").isEmpty():
            return written.select("node", F.col("parent").alias("component"))
        parents, rounds = _next_parents(links, written.select("node", "parent")), rounds + 1


def _next_parents(links: DataFrame, parents: DataFrame) -> DataFrame:
    """The parents after one round, with each node's parent before it."""
    above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
    known = parents.join(above, "parent")
    near = (
        links.join(known.select(F.col("node").alias("other"), "grand"), "other")
        .groupBy("node")
        .agg(F.min("grand").alias("near"))
    )
    none = F.expr("cast(null as " + parents.schema["parent"].dataType.simpleString() + ")")
    offers = F.array(
        F.struct(F.col("node"), F.least("grand", "near").alias("offer"), F.col("parent").alias("old")),
        F.struct(F.col("parent").alias("node"), F.col("near").alias("offer"), none.alias("old")),
    )
    return (
        known.join(near, "node")
        .select(F.inline(offers))
        .groupBy("node")
        .agg(F.min("offer").alias("parent"), F.max("old").alias("before"))
    )


def place_communities(destinations: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per named device: the smallest device name of its component and the component size.

    The graph is bipartite (device to place), so a place contacted by many
    devices costs one edge per device rather than one per device pair.
    """
    place = F.concat_ws(" ", F.lit("place"), F.col("lat").cast("string"), F.col("long").cast("string"))
    edges = (
        destinations.where(F.col("device").isNotNull())
        .select(F.concat(F.lit("device "), "device").alias("a"), place.alias("b"))
        .distinct()
    )
    found = connected_components(edges, "a", "b", out_dir).where(F.col("node").startswith("device "))
    members = found.select(F.substring("node", 8, 2**31 - 1).alias("device"), "component")
    groups = members.groupBy("component").agg(F.min("device").alias("label"), F.count(F.lit(1)).alias("size"))
    return members.join(groups, "component").select("device", F.col("label").alias("component"), "size")
