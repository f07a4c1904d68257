"""Ready-to-run jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame (jobs that store tables run
their writes first and return what was stored). The functions are thin: they
read the inputs and call the operators and plans that do the work, so the
same logic runs against any other source of DataFrames.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinika.functions.masking import mask_email as _mask_email
from klinika.functions.masking import mask_phone as _mask_phone
from klinika.operators import enrich
from klinika.operators import dedupe as _dedupe
from klinika.operators.joins import hot_keys
from klinika.operators.numbering import first_rows, number_rows
from klinika.plans import files as file_jobs
from klinika.plans import counts, episodes, mart, outbreaks, patients, patterns, refresh, release, reports, runlog, senders, spellings
from klinika.schemas import PATIENT_COLUMNS, PATIENT_DISPLAY_KEYS, PATIENT_SCHEMA, VISIT_COLUMNS, VISIT_DISPLAY_KEYS
from klinika.session import scratch_folder
from klinika.sources import json_files
from klinika.sources.store import TableStore
from klinika.sources.tables import read_sources, read_table


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, data_dir)


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return mart.build_mart(s["data_pendaftaran"], s["data_pasien"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])


# --- the mart and its building blocks -------------------------------------------------


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked, enriched 15-column visit mart."""
    return _mart(spark, data_dir)


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient row's id with its masked phone number."""
    p = read_table(spark, data_dir, "data_pasien")
    return p.select("id_pasien", _mask_phone("nomor_telepon").alias("nomor_telepon_masked"))


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient row's id with its masked email address."""
    p = read_table(spark, data_dir, "data_pasien")
    return p.select("id_pasien", _mask_email("email").alias("email_masked"))


def masked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's patient dimension with masked contacts."""
    return enrich.masked_patients(read_table(spark, data_dir, "data_pasien"))


def visits_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration with its masked patient attributes."""
    s = _sources(spark, data_dir)
    return enrich.with_patient(s["data_pendaftaran"], s["data_pasien"])


def visits_with_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration with the diagnosis its exact symptom text maps to."""
    s = _sources(spark, data_dir)
    return enrich.with_diagnosis(s["data_pendaftaran"], s["gejala_to_diagnosis"])


def visits_with_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration with diagnosis and then medicine."""
    s = _sources(spark, data_dir)
    return enrich.with_medicine(s["data_pendaftaran"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])


def count_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of registration rows."""
    v = read_table(spark, data_dir, "data_pendaftaran")
    return v.agg(F.count(F.lit(1)).alias("total"))


def preview_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 mart rows in ascending order of all columns."""
    return mart.preview(_mart(spark, data_dir), 20)


def mart_privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with contact values not in masked form."""
    return mart.privacy_violations(_mart(spark, data_dir))


def mart_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations the mart's joins multiplied into more rows than the source has."""
    s = _sources(spark, data_dir)
    m = mart.build_mart(s["data_pendaftaran"], s["data_pasien"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])
    return mart.fanout(s["data_pendaftaran"], m)


# --- reports over registrations and the mart --------------------------------------------


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_pendaftaran")


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_pasien")


def visits_per_clinic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registrations per clinic and visit day."""
    return reports.visits_per_clinic_day(_visits(spark, data_dir))


# Reports "from the mart" count distinct registrations per group. Every mart
# join is a left join, which keeps each registration and only multiplies its
# rows, so such a count is the same over the narrower plan that performs only
# the joins supplying the grouped columns. That skips the large patient
# shuffle join where no patient column is grouped, and the lookup fan-out
# where no lookup column is.


def _with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return enrich.with_patient(s["data_pendaftaran"], s["data_pasien"])


def visits_per_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registrations per patient district and month (mart definition)."""
    return reports.visits_per_district_month(_with_patient(spark, data_dir))


def payment_mix_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per clinic and payment method with each method's share."""
    return reports.payment_mix_by_clinic(_visits(spark, data_dir))


def top_symptoms_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's five most frequent symptoms."""
    return reports.top_symptoms_per_clinic(_visits(spark, data_dir), 5)


def diagnosis_frequency_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registrations per diagnosis and month (mart definition)."""
    s = _sources(spark, data_dir)
    return reports.diagnosis_frequency_month(enrich.with_diagnosis(s["data_pendaftaran"], s["gejala_to_diagnosis"]))


def medicine_demand_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations prescribed each medicine per Monday-based week (mart definition)."""
    s = _sources(spark, data_dir)
    return reports.medicine_demand_week(
        enrich.with_medicine(s["data_pendaftaran"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])
    )


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient id: registrations, first and last visit, distinct clinics."""
    return reports.patient_visit_summary(_visits(spark, data_dir))


def revisit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the patient's previous visit day."""
    return reports.revisit_intervals(_visits(spark, data_dir))


def running_visits_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registrations per clinic with a running total."""
    return reports.running_visits_by_clinic(_visits(spark, data_dir))


def age_band_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per clinic and patient age band (mart definition)."""
    return reports.age_band_by_clinic(_with_patient(spark, data_dir))


def clinic_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic x payment method counts, one column per method."""
    return reports.clinic_payment_pivot(_visits(spark, data_dir))


def clinic_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic x district counts with clinic subtotals and a grand total (mart definition)."""
    return reports.clinic_district_rollup(_with_patient(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visit days with the most registrations."""
    return reports.busiest_days(_visits(spark, data_dir), 10)


def new_vs_returning_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: first-time and returning patients."""
    return reports.new_vs_returning_month(_visits(spark, data_dir))


def approx_distinct_patients_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per clinic and month (1% relative standard deviation)."""
    return reports.approx_distinct_patients_clinic_month(_visits(spark, data_dir))


def approx_age_quantiles_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles per clinic."""
    s = _sources(spark, data_dir)
    return reports.approx_age_quantiles_clinic(enrich.with_patient(s["data_pendaftaran"], s["data_pasien"]))


def stratified_visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of registration ids within each clinic."""
    return reports.stratified_sample(_visits(spark, data_dir), 0.01, seed=7)


# --- data quality ---------------------------------------------------------------------


def registration_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with malformed ids or id dates differing from the visit date."""
    return reports.registration_id_check(_visits(spark, data_dir))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration ids stored more than once, with row and version counts."""
    return _dedupe.duplicates(_visits(spark, data_dir), "id_pendaftaran")


def duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids stored more than once, with row and version counts."""
    return _dedupe.duplicates(_patients(spark, data_dir), "id_pasien")


def _store_split(spark: SparkSession, data_dir: str, job: str, clean: DataFrame, quarantine: DataFrame,
                 clean_name: str, quarantine_name: str) -> TableStore:
    """Store a clean table and its quarantine together; returns the store."""
    store = warehouse(spark, data_dir, job)
    store.replace({clean_name: clean, quarantine_name: quarantine})
    return store


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registration id whose rows all agree; conflicting ids go to quarantine."""
    store = warehouse(spark, data_dir, "dedupe_visits")
    with store.transaction() as tx:
        clean, quarantine = _dedupe.dedupe(_visits(spark, data_dir), "id_pendaftaran", tx.work)
        tx.write("data_pendaftaran_bersih", clean)
        tx.write("karantina_pendaftaran", quarantine)
    return store.read("data_pendaftaran_bersih")


def dedupe_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient id whose rows all agree; conflicting ids go to quarantine."""
    store = warehouse(spark, data_dir, "dedupe_patients")
    with store.transaction() as tx:
        clean, quarantine = _dedupe.dedupe(_patients(spark, data_dir), "id_pasien", tx.work)
        tx.write("data_pasien_bersih", clean)
        tx.write("karantina_pasien", quarantine)
    return store.read("data_pasien_bersih")


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids used by registrations but missing from the patient table."""
    return reports.orphan_visits(_visits(spark, data_dir), _patients(spark, data_dir))


def symptom_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom texts without an exact diagnosis, and whether a normalised one exists."""
    s = _sources(spark, data_dir)
    return reports.symptom_lookup_coverage(s["data_pendaftaran"], s["gejala_to_diagnosis"])


def diagnosis_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses without a medicine, with the visit rows they reach."""
    s = _sources(spark, data_dir)
    return reports.diagnosis_lookup_coverage(s["data_pendaftaran"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys mapping to more than one row."""
    s = _sources(spark, data_dir)
    return reports.lookup_fanout(s["gejala_to_diagnosis"], s["diagnosis_to_obat"])


def contact_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and email values counted per format class."""
    return reports.contact_format_report(_patients(spark, data_dir))


def email_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose email local part does not follow from their name."""
    return reports.email_name_mismatch(_patients(spark, data_dir))


def number_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with a visit date, numbered 1..N in visit order."""
    v = _visits(spark, data_dir).where(F.col("tanggal_pendaftaran").isNotNull())
    return number_rows(v, VISIT_ORDER)


def first_visits_cap(spark: SparkSession, data_dir: str, max_rows: int = 1200) -> DataFrame:
    """The first ``max_rows`` registrations in visit order."""
    v = _visits(spark, data_dir).where(F.col("tanggal_pendaftaran").isNotNull())
    return first_rows(v, VISIT_ORDER, max_rows)


# Visit order: date, id, then the remaining columns in table order.
VISIT_ORDER = ["tanggal_pendaftaran", "id_pendaftaran"] + [
    c for c in VISIT_COLUMNS if c not in ("tanggal_pendaftaran", "id_pendaftaran")
]


# --- the refresh log ------------------------------------------------------------------


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_logs")


def run_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: successes, failures and the final outcome."""
    return runlog.run_status_daily(_logs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failed log rows."""
    return runlog.failure_streaks(_logs(spark, data_dir))


def days_without_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside the log's range with no log row."""
    return runlog.days_without_run(_logs(spark, data_dir))


def run_reliability_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: days covered, days logged, days ending in success, and the ratio."""
    return runlog.run_reliability_month(_logs(spark, data_dir))


def quarantine_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows failing a validation rule, with their reason codes; clean rows are stored apart."""
    store = warehouse(spark, data_dir, "quarantine_visit_rows")
    with store.transaction() as tx:
        validated = tx.work("_divalidasi", reports.validate_visits(_visits(spark, data_dir), _patients(spark, data_dir)))
        clean, quarantine = reports.split_by_reasons(validated)
        tx.write("data_pendaftaran_bersih", clean)
        tx.write("karantina_pendaftaran", quarantine)
    return store.read("karantina_pendaftaran")


def quarantine_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows failing a validation rule, with their reason codes; clean rows are stored apart."""
    clean, quarantine = reports.split_by_reasons(reports.validate_patients(_patients(spark, data_dir)))
    store = _store_split(spark, data_dir, "quarantine_patient_rows", clean, quarantine,
                         "data_pasien_bersih", "karantina_pasien")
    return store.read("karantina_pasien")



# --- stores under the shared work folder ----------------------------------------------


def warehouse(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """A new table store for one run of a job, seeded with the tables in ``data_dir``.

    It lives under ``spark.checkpoint.dir``; tables the run has not written
    yet are read from ``data_dir``, so no run sees what an earlier one stored.
    """
    return TableStore(spark, scratch_folder(spark, f"klinika/{name}"), seed=lambda table: read_table(spark, data_dir, table))


# --- received files -------------------------------------------------------------------


def _files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, f"berkas_{kind}")


def ingest_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed registration records from the received files; rejects go to quarantine."""
    store = warehouse(spark, data_dir, "ingest_visit_files")
    with store.transaction() as tx:
        accepted, quarantine = refresh.staged_ingest(tx, "pendaftaran")
        tx.write("catatan_pendaftaran", accepted)
        tx.write("karantina_pendaftaran", quarantine)
    return store.read("catatan_pendaftaran")


def ingest_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed patient records from the received files; rejects go to quarantine."""
    store = warehouse(spark, data_dir, "ingest_patient_files")
    with store.transaction() as tx:
        accepted, quarantine = refresh.staged_ingest(tx, "pasien")
        tx.write("catatan_pasien", accepted)
        tx.write("karantina_pasien", quarantine)
    return store.read("catatan_pasien")


def merge_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """data_pendaftaran after upserting the accepted registration records, stored."""
    store = warehouse(spark, data_dir, "merge_visit_files")
    merged = file_jobs.merge_visit_files(store.read("data_pendaftaran"), _files(spark, data_dir, "pendaftaran"))
    store.replace({"data_pendaftaran": merged})
    return store.read("data_pendaftaran")


def merge_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """data_pasien after upserting the accepted patient records, stored."""
    store = warehouse(spark, data_dir, "merge_patient_files")
    merged = file_jobs.merge_patient_files(store.read("data_pasien"), _files(spark, data_dir, "pasien"))
    store.replace({"data_pasien": merged})
    return store.read("data_pasien")


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: form, broken flag, records accepted and rejected."""
    return file_jobs.file_ingest_audit(_files(spark, data_dir, "pendaftaran"), _files(spark, data_dir, "pasien"))


def patient_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive versions of each patient's attributes from the patient files."""
    return file_jobs.patient_change_history(_files(spark, data_dir, "pasien"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt day: how late registration records arrive."""
    return file_jobs.late_arrival_report(_files(spark, data_dir, "pendaftaran"))


def _export_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return scratch_folder(spark, f"klinika/exports/{name}")


def export_visits_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations written as JSON records with display keys, read back as text columns."""
    path = _export_folder(spark, data_dir, "data_pendaftaran_json")
    json_files.export_json(_visits(spark, data_dir), path, VISIT_DISPLAY_KEYS)
    return json_files.read_exported(spark, path, VISIT_DISPLAY_KEYS)


def export_patients_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients written as JSON records with display keys, read back."""
    path = _export_folder(spark, data_dir, "data_pasien_json")
    json_files.export_json(_patients(spark, data_dir), path, PATIENT_DISPLAY_KEYS)
    return json_files.read_exported(spark, path, PATIENT_DISPLAY_KEYS, {"Umur": PATIENT_SCHEMA["umur"].dataType})


# --- stored mart, runs and copies -----------------------------------------------------


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged rebuild of the stored data_mart from the four source tables."""
    return refresh.refresh_mart(warehouse(spark, data_dir, "refresh_mart"))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job: ingest files, upsert sources, rebuild and publish the mart, log."""
    return refresh.daily_refresh(warehouse(spark, data_dir, "daily_refresh"))


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored mart for the registrations and patients the files touch."""
    store = warehouse(spark, data_dir, "incremental_mart_update")
    refresh.refresh_mart(store)
    return refresh.incremental_mart_update(store)


def _published_copy(spark: SparkSession, data_dir: str) -> tuple[TableStore, TableStore]:
    source = warehouse(spark, data_dir, "copy_mart_source")
    refresh.refresh_mart(source)
    target = warehouse(spark, data_dir, "copy_mart_target")
    refresh.copy_table(source, target, "data_mart")
    return source, target


def copy_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mart copied into a second store, replacing the target table there."""
    _, target = _published_copy(spark, data_dir)
    return target.read("data_mart")


def copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-multiset comparison of the source mart and its copy."""
    source, target = _published_copy(spark, data_dir)
    return mart.row_multiset_diff(_mart(spark, data_dir), target.read("data_mart"))


def replace_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registrations written as a whole new snapshot of a stored table."""
    store = warehouse(spark, data_dir, "replace_table_snapshot")
    return refresh.replace_snapshot(store, "data_pendaftaran_salinan", _visits(spark, data_dir))


def logged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one logged table load (a registration snapshot) and return the run log.

    Each call works in a new store seeded with the folder's tables, so the
    result is always the given log plus exactly one row.
    """
    store = warehouse(spark, data_dir, "logged_load")

    def load(tx) -> None:
        tx.write("data_pendaftaran_salinan", _visits(spark, data_dir))

    refresh.logged_load(store, load)
    return store.read(refresh.LOG_TABLE)


def mart_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations whose mart rows the daily refresh would add, remove or change."""
    s = _sources(spark, data_dir)
    lookups = s["gejala_to_diagnosis"], s["diagnosis_to_obat"]
    # Frequent patients in the stored table are frequent after the refresh, too.
    hot = hot_keys(s["data_pendaftaran"], "id_pasien")
    old = mart.build_mart(s["data_pendaftaran"], s["data_pasien"], *lookups, hot=hot)
    visits = file_jobs.merge_visit_files(s["data_pendaftaran"], _files(spark, data_dir, "pendaftaran"))
    patients = file_jobs.merge_patient_files(s["data_pasien"], _files(spark, data_dir, "pasien"))
    new = mart.build_mart(visits, patients, *lookups, hot=hot)
    return mart.change_report(old, new)


def mart_month_slice(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """The mart stored by visit month, and the rows of one month or of all."""
    store = warehouse(spark, data_dir, "mart_month_slice")
    refresh.store_mart_by_month(store, _mart(spark, data_dir))
    return refresh.mart_month_slice(store, month)


def mart_as_of_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with patient details as they were on record at each visit."""
    store = warehouse(spark, data_dir, "mart_as_of_visit")
    records, _ = file_jobs.ingest_patient_files(_files(spark, data_dir, "pasien"))
    merged = file_jobs.merge_visit_files(store.read("data_pendaftaran"), _files(spark, data_dir, "pendaftaran"))
    store.replace({"data_pendaftaran": merged, "catatan_pasien": records})
    s = _sources(spark, data_dir)
    return patients.mart_as_of_visit(
        store.read("data_pendaftaran"), s["data_pasien"], store.read("catatan_pasien"), s["gejala_to_diagnosis"], s["diagnosis_to_obat"]
    )


def anonymised_mart_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """A research copy of the mart in which no profile covers fewer than ``k`` patients."""
    s = _sources(spark, data_dir)
    ids = s["data_pendaftaran"].select("id_pasien").distinct()
    people = ids.join(enrich.masked_patients(s["data_pasien"]), "id_pasien", "left")
    return release.anonymised_release(_mart(spark, data_dir), people, k)


def patient_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per patient with all visits, diagnoses and medicines, for referrals."""
    s = _sources(spark, data_dir)
    return patients.patient_dossiers(s["data_pendaftaran"], s["data_pasien"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])


def diagnosis_outbreak_alerts(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 6, 30), least: int = 5
) -> DataFrame:
    """Districts where a diagnosis became much more frequent in a week than in the eight before."""
    s = _sources(spark, data_dir)
    diagnosed = enrich.with_diagnosis(enrich.with_patient(s["data_pendaftaran"], s["data_pasien"]), s["gejala_to_diagnosis"])
    return outbreaks.outbreak_alerts(diagnosed, first, last, least)


def clinic_name_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with clinic and payment spellings replaced by their reviewed canonical names."""
    return spellings.normalise_spellings(_visits(spark, data_dir), read_table(spark, data_dir, "peta_ejaan"))


# --- streams over the received files --------------------------------------------------


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream received registration files into data_pendaftaran; the table once all are applied."""
    from klinika.streaming import visit_stream

    store = warehouse(spark, data_dir, "stream_visit_files")
    files = visit_stream.received_files_stream(spark, data_dir, "berkas_pendaftaran")
    _run_stream(visit_stream.stream_visit_files(files, store))
    return store.read("data_pendaftaran")


def stream_enriched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream received registration records through the mart enrichment; all rows appended."""
    from klinika.streaming import visit_stream

    store = warehouse(spark, data_dir, "stream_enriched_visits")
    files = visit_stream.received_files_stream(spark, data_dir, "berkas_pendaftaran")
    s = _sources(spark, data_dir)
    _run_stream(
        visit_stream.stream_enriched_visits(files, store, s["data_pasien"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])
    )
    return store.read("kunjungan_diperkaya")


def stream_clinic_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit day and clinic, distinct registrations from the file stream, late records ignored."""
    from klinika.streaming import visit_stream

    store = warehouse(spark, data_dir, "stream_clinic_day_counts")
    files = visit_stream.received_files_stream(spark, data_dir, "berkas_pendaftaran")
    _run_stream(visit_stream.stream_clinic_day_counts(files, store))
    return store.read("kunjungan_poli_harian")


# --- stand-in data, identity, forecasting and suggestions ------------------------------


def generate_patients(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stand-in patients with the patient table's schema and row count, no values taken from it."""
    from klinika.plans import synth

    n = _patients(spark, data_dir).count()
    return synth.generate_patients(spark, n, seed)


def generate_visits(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stand-in registrations with as many rows as the registration table.

    The default shape scaled to n rows: m to 2m visits a day with
    m = ceil(n / 120), so the cap is reached between day 60 and day 120 of
    the calendar, cutting the last day short (for n = 1200 these are exactly
    the defaults: 10 to 20 a day).
    """
    from klinika.plans import synth

    n = _visits(spark, data_dir).count()
    m = max(1, -(-n // 120))
    return synth.generate_visits(spark, "2024-01-01", "2024-06-30", (m, 2 * m), n, seed)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids grouped by shared phone or email; each group named by its smallest id."""
    return reports.patient_identity_clusters(_patients(spark, data_dir))


def patient_merge_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient id with the current record of the person it belongs to; records and id mapping are stored."""
    store = warehouse(spark, data_dir, "patient_merge_by_identity")
    records, _ = file_jobs.ingest_patient_files(_files(spark, data_dir, "pasien"))
    with store.transaction() as tx:
        rows = tx.write("data_pasien", patients.merged_with_receipt(_patients(spark, data_dir), records))
        groups = tx.write("peta_id_pasien", reports.patient_identity_clusters(rows))
        tx.write("pasien_terkini", patients.current_records(rows, groups))
    return store.read("peta_id_pasien").join(store.read("pasien_terkini"), "kelompok").select(
        "id_pasien", "kelompok", *PATIENT_COLUMNS[1:]
    )


def visit_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registrations per clinic for the four weeks after the data ends."""
    from klinika.plans import forecast

    return forecast.visit_volume_forecast(_visits(spark, data_dir))


def symptom_diagnosis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested diagnosis for each symptom text that misses the lookup."""
    from klinika.plans import classifier

    s = _sources(spark, data_dir)
    return classifier.symptom_diagnosis_classifier(s["data_pendaftaran"], s["gejala_to_diagnosis"])


def clinic_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic and payment spellings that differ only in case or spacing."""
    return reports.clinic_name_variants(_visits(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected file records per kind, receipt day and reason."""
    return file_jobs.quarantine_summary(_files(spark, data_dir, "pendaftaran"), _files(spark, data_dir, "pasien"))


# --- patients over time -----------------------------------------------------------------


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits with gaps of fewer than 14 days as one care episode."""
    return episodes.care_episodes(_visits(spark, data_dir), read_table(spark, data_dir, "gejala_to_diagnosis"))


def return_time_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of cases whose patients haven't returned yet, per diagnosis and day."""
    lookup = read_table(spark, data_dir, "gejala_to_diagnosis")
    return episodes.return_times(_visits(spark, data_dir), lookup, dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def distinct_patients_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per clinic for any run of months, from stored monthly summaries."""
    store = warehouse(spark, data_dir, "distinct_patients_any_period")
    counts.store_patient_summaries(store, _visits(spark, data_dir))
    return counts.patients_of_any_period(store)


def private_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly patients per district with noise that hides every single person.

    The session's setting ``spark.klinika.noiseSeed`` decides the noise and must
    stay secret; where it is missing, the session gets a random one.
    """
    if not spark.conf.get("spark.klinika.noiseSeed", None):
        spark.conf.set("spark.klinika.noiseSeed", secrets.token_hex(32))
    months = [f"2024-{m:02}-01" for m in range(1, 7)]
    return counts.private_district_counts(
        _visits(spark, data_dir),
        _patients(spark, data_dir),
        read_table(spark, data_dir, "daftar_kecamatan"),
        months,
        spark.conf.get("spark.klinika.noiseSeed"),
    )


def diagnoses_found_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of diagnoses that one patient in a hundred has, compared with chance."""
    return patterns.diagnoses_found_together(_visits(spark, data_dir), read_table(spark, data_dir, "gejala_to_diagnosis"))


def clinic_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of clinics that one patient in a hundred goes through."""
    return patterns.clinic_pathways(_visits(spark, data_dir))


# --- senders of files -------------------------------------------------------------------


def _notes_and_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    notes = read_table(spark, data_dir, "pengiriman_berkas")
    return notes, _files(spark, data_dir, "pendaftaran"), _files(spark, data_dir, "pasien")


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files against those received and accepted."""
    return senders.delivery_reconciliation(*_notes_and_files(spark, data_dir))


def sender_format_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types in each sender's records, and since when."""
    return senders.sender_format_history(*_notes_and_files(spark, data_dir))
