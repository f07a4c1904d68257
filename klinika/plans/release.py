"""A research copy of the mart in which no profile of personal traits covers fewer than k patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.plans.reports import age_band, month_of
from klinika.session import ensure_checkpoint_dir

PROFILE = ["kelompok_usia", "jenis_kelamin", "kecamatan", "pekerjaan"]
# Traits hidden one after the other while a profile covers too few patients.
HIDDEN_IN_TURN = ["pekerjaan", "kecamatan"]
HIDDEN = "*"


def released_profiles(people: DataFrame, k: int) -> DataFrame:
    """What is released of each profile: ``profile`` as it was and ``shown``; withheld profiles have no row.

    ``people`` has one row per patient id and profile. Profiles are compared
    as structs, in which NULL equals NULL.
    """
    rest = people.select("id_pasien", F.struct(*PROFILE).alias("profile"), F.struct(*PROFILE).alias("shown"))
    levels = []
    for trait in [None, *HIDDEN_IN_TURN]:
        if trait:
            rest = rest.withColumn("shown", F.col("shown").withField(trait, F.lit(HIDDEN)))
        sizes = rest.groupBy("shown").agg(F.count_distinct("id_pasien").alias("patients"))
        sized = rest.join(sizes, "shown")
        levels.append(sized.where(F.col("patients") >= k).select("profile", "shown").distinct())
        rest = sized.where(F.col("patients") < k).drop("patients")
    return reduce(DataFrame.unionByName, levels)


def anonymised_release(mart: DataFrame, people: DataFrame, k: int = 5) -> DataFrame:
    """Mart rows without ids, names, contacts and exact dates, each under a profile of at least ``k`` patients.

    ``people`` holds the mart's distinct patient ids (NULL included) with their
    attributes. Rows of profiles that stay too small with occupation and
    district hidden are withheld.
    """
    ensure_checkpoint_dir(mart.sparkSession)

    def profiled(df: DataFrame) -> DataFrame:
        return df.withColumn("kelompok_usia", age_band(F.col("usia")))

    known = profiled(people).select("id_pasien", *PROFILE).distinct().checkpoint()
    rows = profiled(mart).select(
        month_of("tanggal_pendaftaran").alias("bulan"),
        F.struct(*PROFILE).alias("profile"),
        "poli_tujuan", "metode_pembayaran", "diagnosis", "obat",
    )
    return rows.join(released_profiles(known, k), "profile").select(
        "bulan", "shown.*", "poli_tujuan", "metode_pembayaran", "diagnosis", "obat"
    )
