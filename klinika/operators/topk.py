"""Exact top-k per group without one task per group.

A window over a whole group puts the group in one task; with few groups
(clinics) and many candidates (free-text symptoms) that is a few huge
tasks. Here candidates are first ranked within (group, hash bucket of the
candidate), keeping the best k of each bucket, and only those
``buckets * k`` survivors per group are ranked again. Each candidate lives
in exactly one bucket, so the group's top k is always among the survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], candidate: str, order: list[Column], k: int, rank_col: str, buckets: int = 64
) -> DataFrame:
    """Rows of ``df`` ranked 1..k within each ``group`` by ``order`` (ties by the order columns)."""
    bucket = F.pmod(F.xxhash64(F.col(candidate)), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
