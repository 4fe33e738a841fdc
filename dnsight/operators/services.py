"""Services behind the names that devices ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import clean_domain, lookup_key
from dnsight.operators.enrich import distinct_logs, status_lookup

#: The reply type that tells that a name doesn't exist.
NO_SUCH_NAME = 2
#: Tasks that the rows of one name are dealt to.
PARTS_OF_NAME = 32


def dead_services(
    logs: DataFrame, status: DataFrame, min_queries: int = 100, tz: str = tu.DEFAULT_ZONE
) -> DataFrame:
    """Names that stopped existing for good, with the clients that keep asking for them.

    Answers by the resolver's own lists say nothing about a name, so blocking one
    neither kills nor saves it. Names with too few rows are left out early. A dead name
    may hold a large share of all rows, so each name's rows are dealt to several tasks.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS_OF_NAME)).alias("part")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS_OF_NAME - 1).cast("long"))).alias("part")
    rows = (
        logs.where("client is not null and domain is not null")
        .select("id", "timestamp", "client", "status", "reply_type", lookup_key(clean_domain("domain")).alias("name"), part)
        .join(status_lookup(status), F.col("status") == F.col("status_id"), "left")
        .withColumn("replied", F.col("reply_type").isNotNull() & ~F.col("query_result").eqNullSafe("blocked"))
    )
    missing = F.col("replied") & (F.col("reply_type") == NO_SUCH_NAME)
    answered = F.col("replied") & (F.col("reply_type") != NO_SUCH_NAME)
    candidates = (
        rows.groupBy("name")
        .agg(
            F.max(F.when(answered, F.col("timestamp"))).alias("last"),
            F.max(F.when(missing, F.col("timestamp"))).alias("missed"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("missed > last or last is null and missed is not null")
        .where(F.col("rows") >= min_queries)
        .select("name", "last", every_part)
    )
    since = (
        rows.where(missing).select("timestamp", "name", "part")
        .join(candidates, ["name", "part"])
        .where("last is null or timestamp > last")
        .groupBy("name", "last")
        .agg(F.min("timestamp").alias("since"))
        .select("name", "last", "since", every_part)
    )
    asked = rows.select("id", "timestamp", "client", "name", "part").join(since, ["name", "part"])
    return (
        distinct_logs(asked.where("timestamp >= since"))
        .groupBy("client", "name", "last", "since")
        .agg(F.count(F.lit(1)).alias("num_queries"))
        .where(F.col("num_queries") >= min_queries)
        .select(
            "client", "name", tu.local_time(F.col("last"), tz).alias("last_answer"),
            tu.local_time(F.col("since"), tz).alias("dead_since"), "num_queries",
        )
    )
