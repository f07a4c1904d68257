"""The enrichment steps of the mart: patient attributes, diagnosis, medicine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.functions.masking import mask_email, mask_phone
from klinika.operators.joins import lookup_left_join, salted_left_join
from klinika.schemas import VISIT_COLUMNS

PATIENT_DIM_COLUMNS = [
    "id_pasien",
    "nama_pasien",
    "usia",
    "jenis_kelamin",
    "kecamatan",
    "pekerjaan",
    "nomor_telepon",
    "email",
]


def masked_patients(patients: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The patient dimension of the mart: seven attributes under mart names, contacts masked.

    One output row per input row; no clear-text phone or email survives.
    ``carry`` names extra columns to keep in front.
    """
    return patients.select(
        *carry,
        "id_pasien",
        F.col("nama_lengkap").alias("nama_pasien"),
        F.col("umur").alias("usia"),
        "jenis_kelamin",
        "kecamatan",
        "pekerjaan",
        mask_phone("nomor_telepon").alias("nomor_telepon"),
        mask_email("email").alias("email"),
    )


def with_patient(
    visits: DataFrame, patients: DataFrame, salt_buckets: int = 32, carry: tuple[str, ...] = (), hot: list | None = None
) -> DataFrame:
    """Every registration with its masked patient attributes (left join on id_pasien).

    Keys match only when exactly equal and NULL never matches; a registration
    matching two patient rows appears twice. The patient table may be large, so
    this is a shuffle join in which hot patient ids (a walk-in account) and
    NULL ids are salted instead of landing in one task. ``carry`` names extra
    visit columns to keep in front. ``hot`` lists ids known to be frequent.
    """
    dim = masked_patients(patients)
    return salted_left_join(visits.select(*carry, *VISIT_COLUMNS), dim, "id_pasien", salt_buckets, hot)


def diagnosis_medicine_lookup(symptom_lookup: DataFrame, medicine_lookup: DataFrame) -> DataFrame:
    """symptom -> diagnosis -> medicine, pre-joined.

    ``visits LEFT JOIN s2d ON gejala LEFT JOIN d2m ON diagnosis`` equals
    ``visits LEFT JOIN (s2d LEFT JOIN d2m ON diagnosis) ON gejala``, so the two
    small lookups are combined first and broadcast once.
    """
    s2d = symptom_lookup.select("gejala", "diagnosis")
    d2m = medicine_lookup.select("diagnosis", "obat")
    return s2d.join(d2m, "diagnosis", "left").select("gejala", "diagnosis", "obat")


def with_diagnosis(df: DataFrame, symptom_lookup: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Adds ``diagnosis`` by exact symptom text; misses keep one row with NULL."""
    return lookup_left_join(df, symptom_lookup.select("gejala", "diagnosis"), "gejala", max_broadcast_rows)


def with_medicine(
    df: DataFrame,
    symptom_lookup: DataFrame,
    medicine_lookup: DataFrame,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Adds ``diagnosis`` then ``obat``; a missing diagnosis also gives a missing medicine."""
    combined = diagnosis_medicine_lookup(symptom_lookup, medicine_lookup)
    return lookup_left_join(df, combined, "gejala", max_broadcast_rows)
