"""Reports over the refresh log (etl_logs: id_result, datetime, status).

The log grows by a few rows a day, so its windows are small by nature; the
per-day reports still aggregate before any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def run_status_daily(logs: DataFrame) -> DataFrame:
    """Per log date: successes, failures and the status of the day's last row."""
    return (
        logs.withColumn("tanggal", F.to_date("datetime"))
        .groupBy("tanggal")
        .agg(
            F.count(F.when(F.col("status") == SUCCESS, 1)).cast("long").alias("sukses"),
            F.count(F.when(F.col("status") == FAILED, 1)).cast("long").alias("gagal"),
            F.max_by("status", "id_result").alias("hasil_akhir"),
        )
    )


def failure_streaks(logs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive FAILED rows in id_result order.

    Gaps and islands: a row's island is its position among all rows minus its
    position among rows of its status; consecutive FAILED rows share it.
    """
    all_rows = Window.orderBy("id_result")
    by_status = Window.partitionBy("status").orderBy("id_result")
    island = F.row_number().over(all_rows) - F.row_number().over(by_status)
    failed = logs.withColumn("_island", island).where(F.col("status") == FAILED)
    return failed.groupBy("_island").agg(
        F.min("id_result").alias("id_awal"),
        F.min_by("datetime", "id_result").alias("mulai"),
        F.max_by("datetime", "id_result").alias("selesai"),
        F.count(F.lit(1)).cast("long").alias("jumlah"),
    ).drop("_island")


def _calendar(logs: DataFrame) -> DataFrame:
    """One row per date from the first to the last log date."""
    bounds = logs.agg(F.min(F.to_date("datetime")).alias("lo"), F.max(F.to_date("datetime")).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("tanggal"))


def days_without_run(logs: DataFrame) -> DataFrame:
    """Dates inside the log's range on which nothing was logged."""
    logged = logs.select(F.to_date("datetime").alias("tanggal")).distinct()
    return _calendar(logs).join(logged, "tanggal", "left_anti")


def run_reliability_month(logs: DataFrame) -> DataFrame:
    """Per month: days in range, days logged, days ending in success, and their ratio."""
    daily = run_status_daily(logs).select("tanggal", F.lit(True).alias("_logged"), "hasil_akhir")
    days = _calendar(logs).join(daily, "tanggal", "left")
    return (
        days.groupBy(F.trunc("tanggal", "month").alias("bulan"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("hari"),
            F.count("_logged").cast("long").alias("hari_tercatat"),
            F.count(F.when(F.col("hasil_akhir") == SUCCESS, 1)).cast("long").alias("hari_sukses"),
        )
        .withColumn("rasio", (F.col("hari_sukses") / F.col("hari")).cast("double"))
    )
