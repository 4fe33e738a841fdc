"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dnsight.sources.schemas import SCHEMAS, STATUS_CODES

# Resolver status codes: (id, name, result, description). Codes 15 and 17 are outage signs.
STATUS_SEED = (
    (0, "unknown", "n/a", "The resolver recorded no outcome"),
    (1, "blocked (gravity)", "blocked", "The name is on a subscribed block list"),
    (2, "forwarded", "permitted", "An upstream server was asked"),
    (3, "cached", "permitted", "The answer was still in memory"),
    (4, "blocked (wildcard)", "blocked", "A pattern of the operator's matches the name"),
    (5, "blocked (blacklist)", "blocked", "The operator listed exactly this name"),
    (6, "blocked (external ip)", "blocked", "Upstream answered with the address of a block page"),
    (7, "blocked (external null)", "blocked", "Upstream answered with an all-zero address"),
    (8, "blocked (external nx)", "blocked", "Upstream denied that the name exists, to block it"),
    (9, "blocked (cname gravity)", "blocked", "The name is an alias of one on a subscribed block list"),
    (10, "blocked (cname regex)", "blocked", "The name is an alias of one that a pattern matches"),
    (11, "blocked (cname blacklist)", "blocked", "The name is an alias of one that the operator listed"),
    (12, "retried", "permitted", "The client asked the same question again"),
    (13, "retried (ignored)", "permitted", "A repeated question while its answer was being validated"),
    (14, "already forwarded", "permitted", "The same question was already on its way upstream"),
    (15, "blocked (database busy)", "error", "The query log could not be written, so the query was not let through"),
    (16, "blocked (special domain)", "blocked", "The name is reserved for a special use"),
    (17, "replied from stale cache", "permitted", "Upstream did not answer, so an expired answer was given"),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema (Parquet or CSV with header)."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return read_table(spark, name, table_path(data_dir, name))


def status_codes(spark: SparkSession) -> DataFrame:
    """The 18 seeded status rows, for stores that have no status table yet."""
    return spark.createDataFrame(STATUS_SEED, STATUS_CODES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the folder named in ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); every executor must be able to read it.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir to a location all executors can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables one run of ``job`` writes."""
    return f"{shared_dir(spark)}/dnsight/{job}/{uuid.uuid4().hex}"
