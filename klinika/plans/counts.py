"""Patient counts for publishing: estimates for any period, and counts that give nobody away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klinika.sources.store import TableStore

SUMMARIES = "ringkasan_pasien"
SUMMARY_MONTH = "_bulan"
#: Sketch size as a power of two: a standard error of 0.8 %.
SKETCH = 14


def store_patient_summaries(store: TableStore, visits: DataFrame) -> None:
    """Store one mergeable sketch of the patients of each clinic and month.

    ``visits`` must hold all registrations of the months in it. Summaries of
    other months stay as they are.
    """
    rows = visits.where("poli_tujuan IS NOT NULL AND tanggal_pendaftaran IS NOT NULL AND id_pasien IS NOT NULL")
    month = F.trunc("tanggal_pendaftaran", "month")
    sketches = rows.groupBy("poli_tujuan", month.alias("bulan")).agg(F.hll_sketch_agg("id_pasien", F.lit(SKETCH)).alias("pasien"))
    with store.transaction() as tx:
        tx.write_partitions(SUMMARIES, sketches.withColumn(SUMMARY_MONTH, F.col("bulan").cast("string")), SUMMARY_MONTH)


def patients_of_any_period(store: TableStore) -> DataFrame:
    """Estimated distinct patients of each clinic from any month with visits to any later one, from stored summaries alone."""
    months = store.read(SUMMARIES).select("poli_tujuan", "bulan", "pasien")
    starts = months.select("poli_tujuan", F.col("bulan").alias("dari"))
    # A clinic has a few months, so it has a few hundred periods.
    periods = starts.join(months, "poli_tujuan").where("dari <= bulan")
    so_far = Window.partitionBy("poli_tujuan", "dari").orderBy("bulan")
    merged = periods.withColumn("_all", F.hll_union_agg("pasien").over(so_far))
    return merged.select("poli_tujuan", "dari", F.col("bulan").alias("sampai"), F.hll_sketch_estimate("_all").cast("double").alias("pasien_perkiraan"))


def _plain(text: str) -> F.Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def private_district_counts(
    visits: DataFrame, patients: DataFrame, districts: DataFrame, months: list[str], seed: str, epsilon: float = 1.0
) -> DataFrame:
    """Patients per home district and month with noise that hides every single person (differential privacy).

    ``months`` are first days as ``yyyy-MM-dd``. A person adds at most 1 to each
    month's count, so noise of a scale of ``len(months) / epsilon`` protects the
    release as a whole. It follows from ``seed``, which must stay secret: who
    knows it can take the noise off.
    """
    if not seed or epsilon <= 0:
        raise ValueError("the noise needs a secret seed and a positive epsilon")
    listed = districts.where("kecamatan IS NOT NULL").select("kecamatan").distinct()
    homes = (
        patients.select("id_pasien", _plain("kecamatan").alias("_name"))
        .join(F.broadcast(listed.withColumn("_name", _plain("kecamatan"))), "_name")
        .groupBy("id_pasien")
        .agg(F.min("kecamatan").alias("kecamatan"))
    )
    month = F.trunc("tanggal_pendaftaran", "month")
    seen = visits.select("id_pasien", month.alias("bulan")).where(F.col("bulan").isin([F.lit(m).cast("date") for m in months])).distinct()
    true = seen.join(homes, "id_pasien").groupBy("bulan", "kecamatan").agg(F.count("*").alias("_n"))

    rows = listed.select("kecamatan", F.explode(F.array(*[F.lit(m).cast("date") for m in months])).alias("bulan"))
    digest = F.sha2(F.concat_ws("\x1f", F.lit(seed), "kecamatan", F.col("bulan").cast("string")), 256)
    # The difference of two geometric draws falls off by the same factor on both sides of 0.
    factor = -epsilon / len(months)

    def draw(at: int) -> F.Column:
        uniform = (F.conv(F.substring(digest, at, 13), 16, 10).cast("double") + 0.5) / 2.0**52
        return F.floor(F.log(uniform) / factor)

    count = F.coalesce("_n", F.lit(0)) + draw(1) - draw(14)
    return rows.join(true, ["bulan", "kecamatan"], "left").select("bulan", "kecamatan", count.cast("long").alias("pasien"))
