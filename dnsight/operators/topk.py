"""Exact top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_cols: Sequence[str],
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``, numbered 1..k.

    Rows are first ranked inside ``(group, salt)`` slices, the salt being a
    hash of the tie columns, and only each slice's top k goes on to the
    final per-group ranking. The global top k of a group always survives
    its slice, so the result is exact, while a group with millions of
    candidates is spread over ``salt_buckets`` tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*tie_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    out = pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
    return out.drop("_salt", "_r")
