"""Weeks in which a diagnosis became much more frequent in a district than in the eight weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 8
DEVIATIONS = 3


def outbreak_alerts(diagnosed: DataFrame, first: dt.date, last: dt.date, least: int = 5) -> DataFrame:
    """Districts, diagnoses and weeks with at least ``least`` visits, above the mean plus three deviations before.

    ``diagnosed`` has visits with ``kecamatan`` and ``diagnosis``. A week
    without visits counts as zero; weeks whose eight predecessors are not
    wholly between ``first`` and ``last`` are left out.
    """
    day = F.col("tanggal_pendaftaran")
    visits = diagnosed.where(day.between(F.lit(first), F.lit(last)) & F.col("kecamatan").isNotNull() & F.col("diagnosis").isNotNull())
    weekly = visits.groupBy(F.to_date(F.date_trunc("week", day)).alias("minggu"), "kecamatan", "diagnosis").agg(
        F.count_distinct("id_pendaftaran").alias("kunjungan")
    )
    before = Window.partitionBy("kecamatan", "diagnosis").orderBy(F.unix_date("minggu")).rangeBetween(-7 * WEEKS, -7)
    n = F.col("kunjungan")
    sums = weekly.withColumn("s", F.coalesce(F.sum(n).over(before), F.lit(0))).withColumn("q", F.coalesce(F.sum(n * n).over(before), F.lit(0)))
    # Whole numbers throughout: both sides are multiplied by the number of weeks, then squared.
    above, spread = WEEKS * n - F.col("s"), WEEKS * F.col("q") - F.col("s") * F.col("s")
    unusual = (n >= least) & (above > 0) & (above * above > DEVIATIONS**2 * spread)
    covered = F.date_sub("minggu", 7 * WEEKS) >= F.lit(first)
    return sums.where(unusual & covered).select(
        "minggu", "kecamatan", "diagnosis", "kunjungan", (F.col("s") / WEEKS).alias("rata"), (F.sqrt(spread) / WEEKS).alias("simpangan")
    )
