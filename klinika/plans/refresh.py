"""Logged loads and the daily mart refresh, published atomically to a table store.

Every run appends exactly one row to the run log (``etl_logs``):
``SUCCESS`` when reading, building and writing all finished, else
``FAILED``. The log row of a successful run is published in the same commit
as the tables it describes. On failure the FAILED row is committed on its
own, the staged tables are discarded, and the original error is raised
again; a failure to write that row is attached to the original error as a
note instead of replacing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.functions.keys import id_month
from klinika.operators.joins import broadcast_if_small, hot_keys, lookup_left_join
from klinika.operators.merge import upsert
from klinika.plans.mart import build_mart, write_masked
from klinika.schemas import LOG_SCHEMA, MART_COLUMNS, MART_SCHEMA, PATIENT_COLUMNS, VISIT_COLUMNS, VISIT_SCHEMA
from klinika.sources import json_files
from klinika.sources.store import TableStore, Transaction
from klinika.sources.tables import conform

LOG_TABLE = "etl_logs"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SOURCE_TABLES = ("data_pendaftaran", "data_pasien", "gejala_to_diagnosis", "diagnosis_to_obat")


def append_log_row(tx: Transaction, log_table: str, status: str) -> None:
    """Add one row to the log: next id, local wall-clock time, status. A log new to the store is copied into it first."""
    if not tx.store.has(log_table):
        tx.append(log_table, conform(tx.read(log_table), LOG_SCHEMA))
    last = tx.read(log_table).agg(F.coalesce(F.max("id_result"), F.lit(0)).alias("id"))
    row = last.select((F.col("id") + 1).alias("id_result"), F.localtimestamp().alias("datetime"), F.lit(status).alias("status"))
    tx.append(log_table, conform(row, LOG_SCHEMA))


def logged_load(
    store: TableStore,
    load: Callable[[Transaction], None],
    log_table: str = LOG_TABLE,
    run_id: str | None = None,
) -> None:
    """Run ``load`` inside a store transaction and log its outcome once.

    ``load`` stages its tables through the transaction (or writes elsewhere
    itself), and raises if they must not be published. The log row is written
    after that, so its time is that of the run's end. When ``run_id`` names a run the store already completed, nothing
    runs and nothing is logged, so a restarted job does not repeat itself.
    """
    if run_id is not None and store.has_completed(run_id):
        return
    try:
        with store.transaction(run_id) as tx:
            load(tx)
            append_log_row(tx, log_table, SUCCESS)
    except BaseException as exc:
        try:
            with store.transaction() as tx:
                append_log_row(tx, log_table, FAILED)
        except Exception as log_exc:
            exc.add_note(f"writing the FAILED log row also failed: {log_exc!r}")
        raise


MART_PART = "_bulan_id"


def write_mart(tx: Transaction, mart: DataFrame, replace_all: bool = True) -> None:
    """Stage the mart partitioned by the month inside the registration id.

    With ``replace_all`` the staged rows are the whole new mart, so partitions
    they no longer occupy must disappear: the table is then replaced as a
    whole set of partitions. Otherwise only the partitions present in
    ``mart`` are replaced. Raises if a row has unmasked contacts.
    """
    rows = mart.withColumn(MART_PART, id_month(F.col("id_pendaftaran")))
    if replace_all:
        tx.drop_partitions("data_mart")
    write_masked(rows, lambda checked: tx.write_partitions("data_mart", checked, MART_PART))


MONTH_PART = "_bulan"
UNDATED = "tanpa_tanggal"


def store_mart_by_month(store: TableStore, mart: DataFrame) -> None:
    """Replace the store's monthly mart: one partition per visit month, one for undated visits.

    Raises, and keeps the old mart, if a row has unmasked contacts.
    """
    month = F.coalesce(F.trunc("tanggal_pendaftaran", "month").cast("string"), F.lit(UNDATED))
    with store.transaction() as tx:
        tx.drop_partitions("mart_bulanan")
        write_masked(mart.withColumn(MONTH_PART, month), lambda checked: tx.write_partitions("mart_bulanan", checked, MONTH_PART))


def mart_month_slice(store: TableStore, month: str | None = None) -> DataFrame:
    """``bulan`` and the mart columns of one stored month, reading only its files.

    ``month`` is the month's first day as ``yyyy-MM-dd``, ``UNDATED`` for visits
    without a date, or None for everything. A month without rows gives none.
    """
    paths = store.paths_of("mart_bulanan", None if month is None else [month])
    rows = store.spark.read.schema(MART_SCHEMA).parquet(*paths) if paths else store.spark.createDataFrame([], MART_SCHEMA)
    return rows.select(F.trunc("tanggal_pendaftaran", "month").alias("bulan"), *MART_COLUMNS)


REG_PART = "_bulan_id"


def upsert_registrations(tx: Transaction, records: DataFrame) -> DataFrame:
    """Upsert accepted registration records into data_pendaftaran, partition by partition.

    The table is stored partitioned by the month inside the registration id;
    only the months of the records' ids are read and rewritten (the first
    run partitions the whole table). ``records`` are read several times, so
    they should be stored. Returns the full merged table as the transaction
    sees it.
    """
    name = "data_pendaftaran"
    months = sorted(r[0] for r in records.select(id_month(F.col("id_pendaftaran"))).distinct().collect())
    if tx.store.is_partitioned(name):
        current = tx.read_partitions(name, months, VISIT_SCHEMA)
    else:
        current = tx.read(name).select(*VISIT_COLUMNS)
    merged = upsert(current, records, "id_pendaftaran")
    tx.write_partitions(name, merged.withColumn(REG_PART, id_month(F.col("id_pendaftaran"))), REG_PART)
    return tx.read(name)


def staged_ingest(tx: Transaction, kind: str) -> tuple[DataFrame, DataFrame]:
    """Parse the received files once, stage the validated records (raw text only of rejects), and split them."""
    records = json_files.records_of(tx.read(f"berkas_{kind}"), kind)
    rejected_text = F.when(F.col("alasan").isNotNull(), F.col("mentah"))
    records = tx.work(f"_catatan_{kind}", records.withColumn("mentah", rejected_text))
    return json_files.split_records(records, kind)


def refresh_mart(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rebuild data_mart from the store's four source tables and replace it whole.

    The new mart is staged, checked for unmasked contacts on the way, and published with
    its SUCCESS log row; the previous mart stays readable until then.
    """

    def load(tx: Transaction) -> None:
        s = {name: tx.read(name) for name in SOURCE_TABLES}
        mart = build_mart(s["data_pendaftaran"], s["data_pasien"], s["gejala_to_diagnosis"], s["diagnosis_to_obat"])
        write_mart(tx, mart)

    logged_load(store, load, run_id=run_id)
    return store.read("data_mart")


def daily_refresh(store: TableStore, run_id: str | None = None) -> DataFrame:
    """The whole daily job: ingest files, upsert sources, rebuild the mart, log.

    Rejected file records go to the quarantine tables. Merged source tables
    are staged first (registrations partition by partition, rewriting only
    the months the records touch) and the mart is built from those staged
    snapshots, so no step is computed twice. Everything, log row included, is published in one
    commit; rerunning over the same files gives the same tables.
    """

    def load(tx: Transaction) -> None:
        visit_records, visit_quarantine = staged_ingest(tx, "pendaftaran")
        patient_records, patient_quarantine = staged_ingest(tx, "pasien")
        tx.write("karantina_pendaftaran", visit_quarantine)
        tx.write("karantina_pasien", patient_quarantine)
        visits = upsert_registrations(tx, visit_records)
        patients = tx.write(
            "data_pasien", upsert(tx.read("data_pasien").select(*PATIENT_COLUMNS), patient_records, "id_pasien")
        )
        mart = build_mart(visits, patients, tx.read("gejala_to_diagnosis"), tx.read("diagnosis_to_obat"))
        write_mart(tx, mart)

    logged_load(store, load, run_id=run_id)
    return store.read("data_mart")


class SameTableCopy(ValueError):
    """A copy whose target is its own source."""


def copy_table(source: TableStore, target: TableStore, table: str = "data_mart", target_table: str | None = None) -> DataFrame:
    """Publish ``table`` unchanged into another store, replacing the target there."""
    target_table = target_table or table
    if source.root == target.root and table == target_table:
        raise SameTableCopy(f"refusing to copy {source.root}/{table} onto itself")
    with target.transaction() as tx:
        tx.write(target_table, source.read(table))
    return target.read(target_table)


def replace_snapshot(store: TableStore, table: str, snapshot: DataFrame) -> DataFrame:
    """Replace ``table`` whole with ``snapshot``; on failure it keeps its previous rows."""
    with store.transaction() as tx:
        tx.write(table, snapshot)
    return store.read(table)


def incremental_mart_update(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Apply newly received files to the stored mart, touching only affected rows.

    Mart rows are recomputed only for registrations whose id occurs in an
    accepted registration record, or whose patient id occurs in an accepted
    patient record; all other stored mart rows are kept as they are. The ids
    of these registrations are found first, from the id columns alone, so
    that whole rows are compared with them only once. The mart is stored
    partitioned by the month inside the registration id, and only months
    holding such registrations are read and rewritten. The result equals a
    full rebuild over the merged tables. Source tables, mart and log row are
    published in one commit.
    """

    def load(tx: Transaction) -> None:
        visit_records, visit_quarantine = staged_ingest(tx, "pendaftaran")
        patient_records, patient_quarantine = staged_ingest(tx, "pasien")
        # A registration that no record names has the same rows before and after the merge.
        old_ids = tx.read("data_pendaftaran").select("id_pendaftaran", "id_pasien")
        received = patient_records.select("id_pasien").distinct().withColumn("_tp", F.lit(True))
        of_patients = lookup_left_join(old_ids, received, "id_pasien").where("_tp").select("id_pendaftaran")
        touched = tx.work("_tersentuh", visit_records.select("id_pendaftaran").union(of_patients).distinct())
        months = sorted(r[0] for r in touched.select(id_month(F.col("id_pendaftaran"))).distinct().collect())
        touched_ids, _ = broadcast_if_small(touched.select(F.col("id_pendaftaran").alias("_id")), 1_000_000)

        def matched(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(touched_ids, F.col("id_pendaftaran").eqNullSafe(F.col("_id")), how)

        visits = upsert_registrations(tx, visit_records)
        patients = tx.write(
            "data_pasien", upsert(tx.read("data_pasien").select(*PATIENT_COLUMNS), patient_records, "id_pasien")
        )
        if store.is_partitioned("data_mart"):
            old_mart = tx.read_partitions("data_mart", months, MART_SCHEMA)
        else:
            old_mart = tx.read("data_mart")
            months = None
        kept = matched(old_mart, "left_anti").select(*MART_COLUMNS)
        affected = matched(visits.select(*VISIT_COLUMNS), "left_semi")
        lookups = tx.read("gejala_to_diagnosis"), tx.read("diagnosis_to_obat")
        fresh = build_mart(affected, patients, *lookups, hot=hot_keys(visits, "id_pasien"))
        tx.write("karantina_pendaftaran", visit_quarantine)
        tx.write("karantina_pasien", patient_quarantine)
        write_mart(tx, kept.unionByName(fresh.select(*MART_COLUMNS)), replace_all=months is None)

    logged_load(store, load, run_id=run_id)
    return store.read("data_mart")
