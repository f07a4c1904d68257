"""Canonical clinic and payment names from a reviewed table of spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.operators.joins import lookup_left_join

MAPPED = ["poli_tujuan", "metode_pembayaran"]


def normalise_spellings(visits: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace values that have a reviewed spelling row; all rows and other columns stay as they are.

    The latest review of a spelling counts, then the smallest canonical value
    (NULL last). Values are compared exactly and replaced once.
    """
    latest = F.min(F.struct((-F.unix_date("ditinjau_pada")).alias("age"), F.isnull("baku").alias("none"), "baku"))
    reviewed = spellings.where("ditinjau_pada IS NOT NULL AND ejaan IS NOT NULL").groupBy("kolom", "ejaan").agg(latest.alias("best"))
    out = visits
    for column in MAPPED:
        own = reviewed.where(F.col("kolom") == column).select(F.col("ejaan").alias(column), "best")
        value = F.when(F.col("best").isNull(), F.col(column)).otherwise(F.col("best.baku"))
        out = lookup_left_join(out, own, column).withColumn(column, value).drop("best")
    return out.select(*visits.columns)
