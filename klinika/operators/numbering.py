"""Gap-free global numbering and top-n caps without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the sort key (Spark samples the key to
pick balanced bounds), sorted within each partition, and numbered locally; a
tiny per-partition count table, one row per partition, then gives each
partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klinika.session import ensure_checkpoint_dir, shuffle_partitions


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_rows(df: DataFrame, order_cols: list[str], index_col: str = "urutan", partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 1-based position of each row in ``order_cols`` order.

    Ascending, NULLs first, strings in binary order. Rows equal on every
    order column are interchangeable, so the numbering is well defined when
    the order columns cover all columns.

    The locally numbered data is checkpointed to the shared checkpoint folder,
    which pins partition ids and positions before the offsets are joined back
    and cuts the lineage, so a lost executor cannot renumber a partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    cols = df.columns
    local = (
        df.repartitionByRange(n, *_order(order_cols))
        .sortWithinPartitions(*_order(order_cols))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias(index_col)
    )


def first_rows(df: DataFrame, order_cols: list[str], max_rows: int, index_col: str = "urutan") -> DataFrame:
    """The first ``max_rows`` rows in ``order_cols`` order, numbered 1..max_rows.

    Counts per value of the first column tell where the cap falls, so only
    rows up to that value are sorted and numbered.
    """
    lead = order_cols[0]
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*_order([lead])).rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_before") < max_rows)
    last = reached.agg(F.max(lead)).first()[0]
    # Null comes first in the order.
    within = F.col(lead).isNull() if last is None else F.col(lead).isNull() | (F.col(lead) <= F.lit(last))
    return number_rows(df.where(within), order_cols, index_col).where(F.col(index_col) <= max_rows)
