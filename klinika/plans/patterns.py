"""What often occurs in the same patients: sets of diagnoses, and ways through the clinics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.operators.enrich import with_diagnosis
from klinika.plans.episodes import known_patients
from klinika.session import ensure_checkpoint_dir


def _reaches(count: str, total: int, least: float) -> str:
    """Condition that a count is at least a share of the total, in whole numbers."""
    share = Fraction(str(least))
    return f"CAST({count} AS DECIMAL(38)) * {share.denominator} >= {share.numerator * total}"


def diagnoses_found_together(visits: DataFrame, symptom_lookup: DataFrame, least: float = 0.01) -> DataFrame:
    """Sets of two or more diagnoses that at least a share ``least`` of all diagnosed patients have.

    ``rasio`` compares the set's share of patients (``pangsa``) with what it
    would be if diagnoses fell independently: above 1, they occur together more
    often than by chance.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    rows = with_diagnosis(known_patients(visits), symptom_lookup).where("diagnosis IS NOT NULL")
    patients = rows.groupBy("id_pasien").agg(F.collect_set("diagnosis").alias("items")).select("items").checkpoint()
    total = patients.count()
    # The algorithm rounds the least count, so it gets a slightly lower share.
    found = FPGrowth(itemsCol="items", minSupport=least * 0.999).fit(patients).freqItemsets.where(_reaches("freq", total, least)).checkpoint()
    # Every member of a frequent set is frequent alone, and there are at most 1 / least such diagnoses a patient.
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    sets = found.where("size(items) > 1").select(F.array_sort("items").alias("diagnosis"), F.col("freq").alias("pasien"))
    chance = (
        sets.select("diagnosis", F.explode("diagnosis").alias("item")).join(single, "item").groupBy("diagnosis").agg(F.product("share").alias("chance"))
    )
    share = F.col("pasien") / F.lit(total)
    return sets.join(chance, "diagnosis").select("diagnosis", "pasien", share.alias("pangsa"), (share / F.col("chance")).alias("rasio"))


def clinic_pathways(visits: DataFrame, least: float = 0.01) -> DataFrame:
    """Orders of two or more clinics that at least a share ``least`` of all patients go through.

    Neighbours in a pathway differ; other visits may lie between. Clinics
    visited on one date have no order.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    rows = known_patients(visits).where("tanggal_pendaftaran IS NOT NULL AND poli_tujuan IS NOT NULL")
    days = rows.groupBy("id_pasien", "tanggal_pendaftaran").agg(F.array_sort(F.collect_set("poli_tujuan")).alias("clinics"))
    ways = F.transform(F.array_sort(F.collect_list(F.struct("tanggal_pendaftaran", "clinics"))), lambda d: d["clinics"])
    patients = days.groupBy("id_pasien").agg(ways.alias("sequence")).select("sequence").checkpoint()
    total = patients.count()
    if not total:
        return visits.sparkSession.createDataFrame([], "jalur array<string>, pasien bigint, pangsa double")
    search = PrefixSpan(minSupport=least * 0.999, maxPatternLength=2**31 - 1)
    # A found pattern may also ask for several clinics on one date; those aren't orders.
    found = search.findFrequentSequentialPatterns(patients).where("size(sequence) > 1 AND forall(sequence, s -> size(s) = 1)")
    way = found.where(_reaches("freq", total, least)).select(F.flatten("sequence").alias("jalur"), F.col("freq").alias("pasien"))
    moves = F.zip_with(F.slice("jalur", 2, F.size("jalur") - 1), F.slice("jalur", 1, F.size("jalur") - 1), lambda a, b: a != b)
    return way.where(F.forall(moves, lambda m: m)).withColumn("pangsa", F.col("pasien") / total)
