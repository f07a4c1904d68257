"""Patient records over time and across ids: one record per person, details as of a visit, and dossiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klinika.operators.enrich import PATIENT_DIM_COLUMNS, diagnosis_medicine_lookup, masked_patients, with_medicine
from klinika.operators.joins import hot_keys, lookup_left_join, salted_left_join
from klinika.operators.merge import RECEIPT_ORDER, winners_with_receipt
from klinika.plans.mart import project_mart
from klinika.schemas import PATIENT_COLUMNS, VISIT_COLUMNS

# An account that many people share when they come without registering.
WALK_IN = "P000"


def merged_with_receipt(patients: DataFrame, records: DataFrame) -> DataFrame:
    """The patient table after applying file records, each row with the receipt it came from (NULL for stored rows)."""
    new = winners_with_receipt(records, "id_pasien", PATIENT_COLUMNS)
    kept = patients.select(*PATIENT_COLUMNS).join(new.select("id_pasien"), "id_pasien", "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def current_records(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per group of ids that belong to one person: ``kelompok`` and seven attributes.

    The newest row counts: rows received in files come after all others, in
    the order of receipt; among the others the id numbered last does, and
    then the greatest row.
    """
    attributes = PATIENT_COLUMNS[1:]
    newest = F.struct(*RECEIPT_ORDER, F.length("id_pasien").alias("digits"), "id_pasien", *attributes)
    best = rows.join(groups, "id_pasien").groupBy("kelompok").agg(F.max(newest).alias("r"))
    return best.select("kelompok", *[F.col(f"r.{c}").alias(c) for c in attributes])


def records_at_visits(visits: DataFrame, records: DataFrame) -> DataFrame:
    """For each patient id and visit day, the masked record last received up to that day.

    Works on distinct (id, day) pairs, so even an id with very many visits has
    at most one row per calendar day in its window. Days before an id's first
    record have no row.
    """
    values = F.struct(*RECEIPT_ORDER, *[F.col(c).alias(f"v_{c}") for c in PATIENT_COLUMNS[1:]])
    received = records.select("id_pasien", F.to_date("diterima_pada").alias("day"), values.alias("r"), F.lit(False).alias("asked"))
    days = visits.select("id_pasien", F.col("tanggal_pendaftaran").alias("day")).where("id_pasien IS NOT NULL AND day IS NOT NULL").distinct()
    events = received.unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    per_day = events.groupBy("id_pasien", "day").agg(F.max("r").alias("r"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("id_pasien").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = per_day.withColumn("r", F.last("r", ignorenulls=True).over(so_far)).where("asked AND r IS NOT NULL")
    found = known.select("day", "id_pasien", *[F.col(f"r.v_{c}").alias(c) for c in PATIENT_COLUMNS[1:]])
    return masked_patients(found, carry=("day",))


def mart_as_of_visit(
    visits: DataFrame, patients: DataFrame, records: DataFrame, symptom_lookup: DataFrame, medicine_lookup: DataFrame
) -> DataFrame:
    """The mart with every patient's details as they were on record on the day of the visit.

    Visits before a patient's first file record, and those without a date,
    take the details from ``patients``, the state before the first file.
    """
    details = PATIENT_DIM_COLUMNS[1:]
    at_visit = records_at_visits(visits, records).select("id_pasien", "day", F.struct(*details).alias("recorded"))
    dated = visits.select(*VISIT_COLUMNS, F.col("tanggal_pendaftaran").alias("day")).join(at_visit, ["id_pasien", "day"], "left")
    # Only visits without a record ask for the earlier details; the others have no key to match.
    asking = dated.select(*VISIT_COLUMNS, "recorded", F.when(F.col("recorded").isNull(), F.col("id_pasien")).alias("earlier_id"))
    earlier = masked_patients(patients).select(F.col("id_pasien").alias("earlier_id"), F.struct(*details).alias("earlier"))
    found = salted_left_join(asking, earlier, "earlier_id", hot=hot_keys(visits, "id_pasien"))
    chosen = found.withColumn("p", F.coalesce("recorded", "earlier")).select(*VISIT_COLUMNS, *[F.col(f"p.{c}") for c in details])
    return project_mart(with_medicine(chosen, symptom_lookup, medicine_lookup))


def patient_dossiers(visits: DataFrame, patients: DataFrame, symptom_lookup: DataFrame, medicine_lookup: DataFrame) -> DataFrame:
    """One nested record per patient: masked profile versions and all visits with their possible treatments.

    The walk-in account is no patient and has no dossier. Repeated rows count
    once, and every list is sorted by its fields.
    """

    def listed(rows: DataFrame, key: str, name: str) -> DataFrame:
        fields = F.struct(*[c for c in rows.columns if c != key])
        return rows.groupBy(key).agg(F.sort_array(F.collect_list(fields)).alias(name))

    people = masked_patients(patients).where(F.col("id_pasien") != WALK_IN).distinct()
    treatments = diagnosis_medicine_lookup(symptom_lookup, medicine_lookup).where("gejala IS NOT NULL AND diagnosis IS NOT NULL")
    own = visits.where(F.col("id_pasien") != WALK_IN).select(
        "id_pasien", "tanggal_pendaftaran", "id_pendaftaran", "poli_tujuan", "metode_pembayaran", "gejala"
    )
    treated = lookup_left_join(own.distinct(), listed(treatments.distinct(), "gejala", "terapi"), "gejala")
    none = F.expr("CAST(array() AS array<struct<diagnosis:string,obat:string>>)")
    history = listed(treated.withColumn("terapi", F.coalesce("terapi", none)), "id_pasien", "kunjungan")
    empty = F.array().cast(history.schema["kunjungan"].dataType)
    return listed(people, "id_pasien", "profil").join(history, "id_pasien", "left").select(
        "id_pasien", "profil", F.coalesce("kunjungan", empty).alias("kunjungan")
    )
