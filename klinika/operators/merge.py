"""Upserts of received records into a table, latest receipt winning.

The winner per key is found with one aggregation (``max`` over a struct whose
leading fields are the receipt order), which pre-aggregates on the map side.
Table rows whose key has a winner are removed with an anti join and the
winners appended, so the merge is idempotent and batches applied in receipt
order give the same table as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECEIPT_ORDER = ["diterima_pada", "nama_berkas", "urutan"]


def winners(records: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the record with the latest (diterima_pada, nama_berkas, urutan)."""
    best = F.max(F.struct(*[F.col(c) for c in RECEIPT_ORDER], *[F.col(c).alias(f"v_{c}") for c in value_cols]))
    return records.groupBy(key).agg(best.alias("_w")).select(
        *[F.col(f"_w.v_{c}").alias(c) for c in value_cols]
    )


def winners_with_receipt(records: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Like :func:`winners`, keeping the receipt order columns of each winner."""
    best = F.max(F.struct(*[F.col(c) for c in RECEIPT_ORDER], *[F.col(c).alias(f"v_{c}") for c in value_cols]))
    return records.groupBy(key).agg(best.alias("_w")).select(
        *[F.col(f"_w.v_{c}").alias(c) for c in value_cols], *[F.col(f"_w.{c}").alias(c) for c in RECEIPT_ORDER]
    )


def upsert(table: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """The table after applying records: untouched rows kept with repeats, one winner per record key."""
    cols = table.columns
    win = winners(records, key, cols)
    kept = table.join(win.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(win.select(*cols))


def version_history(records: DataFrame, key: str, attr_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Successive attribute versions per key with their validity interval.

    A record starts a new version when any attribute differs from the
    previous record of its key (NULL equal to NULL). ``berlaku_dari`` is the
    version's receipt time, ``berlaku_sampai`` the next version's (NULL for
    the current one), ``terkini`` marks the current version.

    Records are range-partitioned on (key, receipt order), so one key with
    very many records is spread over several tasks instead of one window.
    Neighbours are compared within each partition; the first row of a
    partition is compared with the last row of the partition before it, and
    the last version of a partition finds its successor among the first
    versions of later partitions. Those boundary tables have one row per
    partition and are broadcast.
    """
    from klinika.session import ensure_checkpoint_dir, shuffle_partitions

    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    order_cols = [key, *RECEIPT_ORDER]
    attrs = F.struct(*[F.col(c) for c in attr_cols])
    cols = [key, *attr_cols, *RECEIPT_ORDER]
    sorted_rows = (
        records.select(*cols)
        .repartitionByRange(n, *[F.col(c) for c in order_cols])
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Last record of each partition: the predecessor of the next partition's first row.
    last = sorted_rows.groupBy("_part").agg(
        F.max(F.struct(*[F.col(c) for c in order_cols], attrs.alias("a"))).alias("_last")
    )
    prev_part = F.broadcast(last.select((F.col("_part") + 1).alias("_part"), "_last"))
    within = Window.partitionBy("_part", key).orderBy(*RECEIPT_ORDER)
    flagged = (
        sorted_rows.withColumn("_prev", F.lag(attrs).over(within))
        .join(prev_part, "_part", "left")
        .withColumn(
            "_prev",
            F.when(
                F.col("_prev").isNull() & (F.col("_last")[key] == F.col(key)), F.col("_last")["a"]
            ).otherwise(F.col("_prev")),
        )
        .withColumn("_first_of_key", F.col("_prev").isNull() & ~F.coalesce(F.col("_last")[key] == F.col(key), F.lit(False)))
        .where(F.col("_first_of_key") | ~F.col("_prev").eqNullSafe(attrs))
        .drop("_last", "_prev", "_first_of_key")
    )
    versions = flagged.checkpoint(eager=True)
    # First version of each partition, and for every partition the first version of the
    # next partition that has any: the successor of a partition's last version.
    firsts = versions.groupBy("_part").agg(
        F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    )
    later = Window.orderBy("_part")
    nxt_part = F.broadcast(
        firsts.select("_part", F.lead("_first").over(later).alias("_next_first"))
    )
    next_within = F.lead("diterima_pada").over(within)
    return (
        versions.withColumn("_next", next_within)
        .join(nxt_part, "_part", "left")
        .withColumn(
            "_next",
            F.when(
                F.col("_next").isNull() & (F.col("_next_first")[key] == F.col(key)),
                F.col("_next_first")["diterima_pada"],
            ).otherwise(F.col("_next")),
        )
        .select(
            key,
            *attr_cols,
            F.col("diterima_pada").alias("berlaku_dari"),
            F.col("_next").alias("berlaku_sampai"),
            F.col("_next").isNull().alias("terkini"),
        )
    )
