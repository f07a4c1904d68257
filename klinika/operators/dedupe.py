"""Duplicate detection and collapse by key, treating NULL as equal to NULL.

Every step is a grouping with map-side partial aggregation, so a key holding
a large share of the rows costs one partial row per map task instead of
sending all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.operators.joins import salted_left_join


def version_counts(df: DataFrame, key: str) -> DataFrame:
    """Per key: baris (rows) and versi (distinct whole rows, NULL equal to NULL)."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(key).agg(
        F.sum("_n").cast("long").alias("baris"), F.count(F.lit(1)).cast("long").alias("versi")
    )


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keys stored in more than one row, with their row and version counts."""
    return version_counts(df, key).where(F.col("baris") > 1).select(key, "baris", "versi")


def dedupe(
    df: DataFrame, key: str, stage: Callable[[str, DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Collapse rows to one per key; keys with differing versions go to quarantine.

    Returns ``(clean, quarantine)``. ``clean`` has one row per key whose rows
    are all equal; ``quarantine`` has every row of the conflicting keys.
    Comparing the smallest and largest whole row of a key (struct ordering is
    null-aware) decides conflicts in one aggregation. ``stage`` may
    materialise that per-key result (e.g. a table-store write) so the clean
    and quarantine outputs do not both recompute it.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    per_key = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    if stage is not None:
        per_key = stage("_per_kunci", per_key)
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.where(same).select(*[F.col("_lo")[c].alias(c) for c in cols])
    conflicting = per_key.where(~same).select(key, F.lit(True).alias("_conflict"))
    quarantine = (
        salted_left_join(df, conflicting, key).where(F.col("_conflict")).drop("_conflict")
    )
    return clean, quarantine
