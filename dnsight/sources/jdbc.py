"""Reading the log store's tables from a relational database over JDBC.

The log table is read in parallel slices of its id range, one Spark task
per slice, so the database serves many narrow range scans instead of one
full scan through a single connection, and every aggregation then runs
in the cluster. The small status and device tables are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.sources.schemas import DNS_LOGS, NETWORK_DEVICES, STATUS_CODES


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest id of ``table``, asked of the database itself."""
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_logs(
    spark: SparkSession,
    url: str,
    properties: dict,
    table: str = "dns_logs",
    slices: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The log table in ``slices`` parallel id ranges, cast to the declared log schema."""
    lo, hi = id_bounds(spark, url, table, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, int(slices)),
        properties=props,
    )
    return _select(df, DNS_LOGS)


def read_status(spark: SparkSession, url: str, properties: dict, table: str = "status_codes") -> DataFrame:
    return _select(spark.read.jdbc(url, table, properties=properties), STATUS_CODES)


def read_devices(
    spark: SparkSession, url: str, properties: dict, table: str = "network_devices"
) -> DataFrame:
    return _select(spark.read.jdbc(url, table, properties=properties), NETWORK_DEVICES)
