"""Streaming ingestion of received registration files.

The source is a folder into which received files arrive as Parquet files of
``(nama_berkas, diterima_pada, isi)`` rows. Each micro-batch is parsed with
the same expressions as the batch ingestion.

Sinks write through :class:`~klinika.sources.store.TableStore`
transactions inside ``foreachBatch``. The micro-batch id is recorded in the
same commit as the data, and a replayed batch (after a restart from the
checkpoint) whose id is already recorded is skipped, so every file is
applied exactly once and readers never see a half-applied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from klinika.functions.keys import date_month, id_month
from klinika.operators.merge import RECEIPT_ORDER, winners_with_receipt
from klinika.plans import files as file_jobs
from klinika.plans.mart import build_mart
from klinika.schemas import FILE_SCHEMA, VISIT_COLUMNS, VISIT_SCHEMA
from klinika.sources import json_files
from klinika.sources.store import TableStore


def received_files_stream(
    spark: SparkSession, folder: str, table: str = "berkas_pendaftaran", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of file rows from everything named ``<table>*.parquet`` in ``folder``: Parquet files, or folders of them."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _start(stream: DataFrame, store: TableStore, name: str, handler, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(f"{name}_{abs(hash(store.root)) % 10**8}")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_run_id(name: str, batch_id: int) -> str:
    return f"{name}:{batch_id}"


WINNERS = "_pemenang_pendaftaran"
PART = "_bulan_id"
WINNER_SCHEMA = T.StructType(
    [
        T.StructField("id_pendaftaran", T.StringType()),
        T.StructField("diterima_pada", T.TimestampNTZType()),
        T.StructField("nama_berkas", T.StringType()),
        T.StructField("urutan", T.IntegerType()),
    ]
)


def merge_visit_file_batch(store: TableStore, batch: DataFrame, run_id: str | None = None) -> None:
    """Apply one batch of received files: quarantine rejects, upsert accepted records.

    The stored registration table is partitioned by the month inside the
    registration id (:func:`~klinika.functions.keys.id_month`); a batch
    reads and rewrites only the partitions its records touch (the first
    batch partitions the seed table). The receipt order of each id's current
    winner is kept in a side table partitioned the same way, so a batch
    holding an older record than one already applied cannot overwrite it:
    the result does not depend on how files fall into batches.
    """
    if run_id is not None and store.has_completed(run_id):
        return
    with store.transaction(run_id) as tx:
        records = tx.work("_catatan", json_files.records_of(batch, "pendaftaran"))
        accepted, quarantine = json_files.split_records(records, "pendaftaran")
        batch_winners = winners_with_receipt(accepted, "id_pendaftaran", VISIT_COLUMNS)
        tx.append("karantina_pendaftaran", quarantine)
        fresh = tx.work("_baru", batch_winners.withColumn(PART, id_month(F.col("id_pendaftaran"))))
        touched = [r[0] for r in fresh.select(PART).distinct().collect()]
        if store.is_partitioned("data_pendaftaran"):
            table = tx.read_partitions("data_pendaftaran", touched, VISIT_SCHEMA)
        else:
            table = tx.read("data_pendaftaran").select(*VISIT_COLUMNS)
        prior = tx.read_partitions(WINNERS, touched, WINNER_SCHEMA).alias("p")
        b = fresh.alias("b")
        newer = b.join(prior, F.col("b.id_pendaftaran") == F.col("p.id_pendaftaran"), "left").where(
            F.col("p.id_pendaftaran").isNull()
            | (F.struct(*[F.col(f"b.{c}") for c in RECEIPT_ORDER]) > F.struct(*[F.col(f"p.{c}") for c in RECEIPT_ORDER]))
        ).select("b.*")
        newer_ids = newer.select("id_pendaftaran")
        winners = (
            tx.read_partitions(WINNERS, touched, WINNER_SCHEMA)
            .join(newer_ids, "id_pendaftaran", "left_anti")
            .unionByName(newer.select(*WINNER_SCHEMA.fieldNames()))
        )
        merged = table.join(newer_ids, "id_pendaftaran", "left_anti").unionByName(newer.select(*VISIT_COLUMNS))
        tx.write_partitions("data_pendaftaran", merged.withColumn(PART, id_month(F.col("id_pendaftaran"))), PART)
        tx.write_partitions(WINNERS, winners.withColumn(PART, id_month(F.col("id_pendaftaran"))), PART)


def stream_visit_files(
    files: DataFrame, store: TableStore, name: str = "stream_visit_files", available_now: bool = True
) -> StreamingQuery:
    """Start the stream that upserts each batch of received files into data_pendaftaran."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_visit_file_batch(store, batch, _batch_run_id(name, batch_id))

    return _start(files, store, name, handler, available_now)


def stream_enriched_visits(
    files: DataFrame,
    store: TableStore,
    patients: DataFrame,
    symptom_lookup: DataFrame,
    medicine_lookup: DataFrame,
    name: str = "stream_enriched_visits",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that appends enriched mart rows for every accepted record.

    Each batch goes through the same plan as the batch mart (salted patient
    join, broadcast lookups), with the record's file name and position kept.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        run_id = _batch_run_id(name, batch_id)
        if store.has_completed(run_id):
            return
        accepted, quarantine = file_jobs.ingest_visit_files(batch)
        rows = build_mart(accepted, patients, symptom_lookup, medicine_lookup, carry=("nama_berkas", "urutan"))
        with store.transaction(run_id) as tx:
            tx.append("kunjungan_diperkaya", rows)
            tx.append("karantina_pendaftaran", quarantine)

    return _start(files, store, name, handler, available_now)


COUNTED = "_pendaftaran_tepat_waktu"
ON_TIME_SCHEMA = T.StructType([f for f in VISIT_SCHEMA.fields if f.name in ("tanggal_pendaftaran", "poli_tujuan", "id_pendaftaran")])


def on_time_registrations(files: DataFrame, max_late_days: int = 7) -> DataFrame:
    """Distinct (day, clinic, registration) of accepted records that weren't late.

    A record is late when its file arrived more than ``max_late_days`` days
    after its visit date.
    """
    records, _ = file_jobs.ingest_visit_files(files)
    on_time = F.date_diff(F.to_date("diterima_pada"), "tanggal_pendaftaran") <= max_late_days
    return records.where(on_time & F.col("poli_tujuan").isNotNull()).select(*ON_TIME_SCHEMA.fieldNames()).distinct()


def count_visit_file_batch(store: TableStore, batch: DataFrame, run_id: str | None = None) -> None:
    """Add one batch of received files to the stored counts per visit day and clinic.

    The registrations counted so far are stored by visit month, so a record
    that is sent again adds nothing however late, and a batch reads and
    rewrites only the months that it touches.
    """
    if run_id is not None and store.has_completed(run_id):
        return
    month = date_month(F.col("tanggal_pendaftaran"))
    with store.transaction(run_id) as tx:
        fresh = tx.work("_tepat_waktu", on_time_registrations(batch))
        months = sorted(r[0] for r in fresh.select(month).distinct().collect())
        known = tx.read_partitions(COUNTED, months, ON_TIME_SCHEMA)
        tx.write_partitions(COUNTED, known.unionByName(fresh).distinct().withColumn(PART, month), PART)
        counts = (
            tx.read_partitions(COUNTED, months, ON_TIME_SCHEMA)
            .groupBy("tanggal_pendaftaran", "poli_tujuan")
            .agg(F.count(F.lit(1)).cast("long").alias("kunjungan"))
        )
        tx.write_partitions("kunjungan_poli_harian", counts.withColumn(PART, month), PART)


def stream_clinic_day_counts(
    files: DataFrame, store: TableStore, name: str = "stream_clinic_day_counts", available_now: bool = True
) -> StreamingQuery:
    """Keep the stored counts per visit day and clinic current from the file stream."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        count_visit_file_batch(store, batch, _batch_run_id(name, batch_id))

    return _start(files, store, name, handler, available_now)
