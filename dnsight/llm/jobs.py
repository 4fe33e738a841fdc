"""Ready jobs of ``(spark, data_dir)`` over the text tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.llm import (
    alignment,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    packing,
    quality,
    simhash,
    token_counts,
    url_rules,
    vector_search,
)
from dnsight.llm.url_rules import Rule

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: The mixture: two domains of sources count alike, and in each English twice as much as another language.
MIXTURE_WEIGHTS = {(domain, "en"): 2.0 for domain in ("broad", "narrow")}
#: It takes this share of all tokens. Sources above their weight are cut, and documents of those
#: below it are taken up to this many times.
MIXTURE_SHARE = 0.9
MIXTURE_EPOCHS = 4


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, adding up to the document's."""
    return token_counts.count_section_tokens(table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Each piece of ``documents`` with a checksum of its token ids and its place in a sequence."""
    pieces = packing.token_pieces(documents).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(pieces)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model that a fifth of the documents is held out from."""
    documents = table(spark, data_dir, "documents")
    model = quality.train(documents, table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of four words."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words=4)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, with the rule that allows or blocks it."""
    judged = url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_levels() -> dict[str, Column]:
    """The mixture's tree: sources with a one-digit number are broad crawls, the others narrow ones."""
    broad = F.col("source").rlike(r"^\D*\d$")
    return {
        "domain": F.when(broad, "broad").otherwise("narrow"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def mixture(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """How often the mixture takes each of ``documents``, with the columns that ``carried`` names."""
    return mixing.mix(
        documents, source_levels(), MIXTURE_WEIGHTS, share=MIXTURE_SHARE, epochs=MIXTURE_EPOCHS, carried=carried
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens and how often the mixture takes it."""
    return mixture(table(spark, data_dir, "documents"))


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, matched where both end at the same byte."""
    return alignment.align_vocabularies(table(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of documents with similar ones."""
    return simhash.similar_fingerprints(table(spark, data_dir, "documents"))
