"""Courses of treatment: care episodes, and the time until patients return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klinika.operators.enrich import with_diagnosis

#: Patient id that the clinics use for everybody who comes without registration.
WALK_IN = "P000"


def known_patients(visits: DataFrame) -> DataFrame:
    """Registrations that belong to one known person."""
    return visits.where(F.col("id_pasien").isNotNull() & (F.col("id_pasien") != WALK_IN))


def care_episodes(visits: DataFrame, symptom_lookup: DataFrame, gap_days: int = 14) -> DataFrame:
    """Each patient's visits with fewer than ``gap_days`` days between neighbouring dates, as one episode.

    One row per episode: its first and last visit date (``mulai``, ``selesai``),
    distinct registrations (``kunjungan``), and its clinics and diagnoses in
    order. Visits without a patient or date, and those of the walk-in account,
    are left out.
    """
    dated = with_diagnosis(known_patients(visits).where("tanggal_pendaftaran IS NOT NULL"), symptom_lookup)
    # A session lasts until its gap is over, so a visit on that very day would still join it.
    gap = f"{gap_days * 24 - 1} hours"
    sessions = dated.withColumn("_at", F.col("tanggal_pendaftaran").cast("timestamp_ntz")).groupBy(
        "id_pasien", F.session_window("_at", gap)
    )
    return sessions.agg(
        F.min("tanggal_pendaftaran").alias("mulai"),
        F.max("tanggal_pendaftaran").alias("selesai"),
        F.size(F.collect_set("id_pendaftaran")).cast("long").alias("kunjungan"),
        F.array_sort(F.collect_set("poli_tujuan")).alias("poli"),
        F.array_sort(F.collect_set("diagnosis")).alias("diagnosis"),
    ).drop("session_window")


def return_times(visits: DataFrame, symptom_lookup: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each diagnosis, the share of cases whose patients haven't returned after so many days (Kaplan-Meier).

    A case is a patient's diagnosis on one date between ``first`` and ``last``.
    It ends when the patient next comes, for whatever reason. Patients who
    haven't come again count as observed until ``last``, not as cured. One row
    per diagnosis and day on which cases end: ``berisiko`` (cases still open
    then), ``kembali`` (cases that end) and ``belum_kembali`` (estimated share
    that stays open beyond that day).
    """
    known = known_patients(visits).where(F.col("tanggal_pendaftaran").between(first, last))
    # Both steps below group by patient, so the rows are dealt out once.
    rows = with_diagnosis(known, symptom_lookup).select("id_pasien", "tanggal_pendaftaran", "diagnosis").repartition("id_pasien")
    days = rows.groupBy("id_pasien", "tanggal_pendaftaran").agg(F.collect_set("diagnosis").alias("diagnoses"))
    following = F.lead("tanggal_pendaftaran").over(Window.partitionBy("id_pasien").orderBy("tanggal_pendaftaran"))
    cases = days.withColumn("next", following).select(
        F.explode("diagnoses").alias("diagnosis"),
        F.datediff(F.coalesce("next", F.lit(last)), "tanggal_pendaftaran").alias("hari"),
        F.col("next").isNotNull().alias("returned"),
    )
    ended = cases.groupBy("diagnosis", "hari").agg(F.count("*").alias("cases"), F.count_if("returned").alias("kembali"))
    by_day = Window.partitionBy("diagnosis").orderBy("hari")
    still = F.sum("cases").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        ended.withColumn("berisiko", still)
        .where("kembali > 0")
        .withColumn("belum_kembali", F.product(1 - F.col("kembali") / F.col("berisiko")).over(by_day))
        .select("diagnosis", "hari", "berisiko", "kembali", "belum_kembali")
    )
