"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. Its result is written as
Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.llm import jobs, quality
from dnsight.llm.exact_dedup import without_exact_duplicates
from dnsight.llm.near_dedup import without_near_duplicates
from dnsight.llm.rows import number_rows, numbered
from dnsight.sources.tables import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, numbered; it learns from the folder's labels."""
    return number_rows(quality.with_good_quality(docs, quality.train(docs, jobs.table(spark, sf_dir, "labels"))))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def distinct_enough(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as it takes to bring its source to its weight."""
    docs, number = numbered(docs)
    taken = jobs.mixture(docs, carried=[number]).where("copies > 0").select(number, "copies")
    # Kept together, the documents' own columns can't be mistaken for the mixture's.
    whole = docs.select(number, F.struct(docs.drop(number).columns).alias("document"))
    repeated = whole.join(taken, number).select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_enough),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` of ``sf_dir``."""
    out_dir = run_dir(spark, "corpus_pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
