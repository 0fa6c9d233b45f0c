"""Ranking within groups without putting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank",
                    buckets: int = 64) -> DataFrame:
    """The first k rows of each group by the given order, skew-safe.

    A group holding a large share of the rows is first cut into ``buckets``
    pieces by a hash; each piece keeps its own first k, and only those
    candidates (at most k per piece) are ranked per group.
    """
    salt = F.abs(F.xxhash64(*df.columns)) % buckets
    pre = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", salt)
        .withColumn("_pre", F.row_number().over(pre))
        .where(F.col("_pre") <= k)
        .drop("_pre", "_bucket")
    )
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
