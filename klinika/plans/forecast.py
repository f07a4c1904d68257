"""Daily registration forecast per clinic, for staff and stock planning.

A weekday profile model: the forecast for a future day is the clinic's mean
daily registrations on that weekday, with recent weeks weighing more. Fitting
is a handful of aggregations over one row per (clinic, day), so it costs little
more than reading the registrations, and every clinic is fitted in parallel.

Clinic names are trimmed and case-folded so spelling variants of one clinic are
forecast together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.functions.keys import normalise_text


def daily_clinic_counts(visits: DataFrame) -> DataFrame:
    """(poli, tanggal, kunjungan) per visit day; clinic names normalised.

    A visit dated more than a year from the date in its id is a slip of the
    pen; it counts on the id's date.
    """
    d = F.col("tanggal_pendaftaran")
    written = F.try_to_date(F.substring("id_pendaftaran", 4, 8), "yyyyMMdd")
    day = F.when(F.abs(F.date_diff(d, written)) >= 300, written).otherwise(d)
    known = visits.where(d.isNotNull() & F.col("poli_tujuan").isNotNull())
    return known.groupBy(normalise_text(F.col("poli_tujuan")).alias("poli"), day.alias("tanggal")).agg(
        F.count_distinct("id_pendaftaran").cast("long").alias("kunjungan")
    )


def fit_and_forecast(daily: DataFrame, horizon_days: int = 28, half_life: int = 28, cutoff: str | None = None) -> DataFrame:
    """Forecast the ``horizon_days`` days after the table's last day (or ``cutoff``) for every clinic.

    All days from a clinic's first one count, those without registrations as
    zero; a day's weight halves every ``half_life`` days.
    """
    if cutoff is not None:
        daily = daily.where(F.col("tanggal") <= F.lit(cutoff).cast("date"))
    end = daily.agg(F.max("tanggal").alias("_last"))
    last = daily.groupBy("poli").agg(F.min("tanggal").alias("_first")).join(F.broadcast(end))
    window_days = last.select("poli", "_last", F.explode(F.sequence("_first", "_last")).alias("tanggal"))
    hist = window_days.join(daily, ["poli", "tanggal"], "left").select(
        "poli",
        F.coalesce("kunjungan", F.lit(0)).alias("kunjungan"),
        F.dayofweek("tanggal").alias("_dow"),
        F.pow(F.lit(0.5), F.date_diff("_last", "tanggal") / half_life).alias("_w"),
    )
    mean = F.sum(F.col("_w") * F.col("kunjungan")) / F.sum("_w")
    square = F.sum(F.col("_w") * F.col("kunjungan") * F.col("kunjungan")) / F.sum("_w")
    level = hist.groupBy("poli").agg(mean.alias("_level"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("_sd"))
    weekday = hist.groupBy("poli", "_dow").agg(mean.alias("_dow_mean"))
    future = last.select(
        "poli", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("tanggal")
    ).withColumn("_dow", F.dayofweek("tanggal"))
    f = future.join(level, "poli").join(weekday, ["poli", "_dow"], "left")
    point = F.coalesce(F.col("_dow_mean"), F.col("_level"))
    spread = F.coalesce(F.col("_sd"), F.lit(0.0)) * 1.2816  # 80% interval under a normal error
    return f.select(
        F.col("poli").alias("poli_tujuan"),
        "tanggal",
        point.cast("double").alias("perkiraan"),
        F.greatest(point - spread, F.lit(0.0)).cast("double").alias("batas_bawah"),
        (point + spread).cast("double").alias("batas_atas"),
    )


def display_names(visits: DataFrame) -> DataFrame:
    """(poli, poli_tujuan): each normalised clinic with its most common stored spelling."""
    counts = (
        visits.where(F.col("poli_tujuan").isNotNull())
        .groupBy("poli_tujuan")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("poli", normalise_text(F.col("poli_tujuan")))
    )
    return counts.groupBy("poli").agg(F.max_by("poli_tujuan", F.struct("_n", "poli_tujuan")).alias("_nama"))


def visit_volume_forecast(visits: DataFrame, horizon_days: int = 28, half_life: int = 28) -> DataFrame:
    """Forecast daily registrations per clinic for the next ``horizon_days`` days.

    Clinics are reported under their most common stored spelling.
    """
    fc = fit_and_forecast(daily_clinic_counts(visits), horizon_days, half_life)
    names = display_names(visits)
    return fc.join(names, fc["poli_tujuan"] == names["poli"], "left").select(
        F.coalesce(F.col("_nama"), fc["poli_tujuan"]).alias("poli_tujuan"),
        "tanggal",
        "perkiraan",
        "batas_bawah",
        "batas_atas",
    )


def backtest(visits: DataFrame, cutoff: str, horizon_days: int = 28, half_life: int = 28) -> DataFrame:
    """Mean absolute error of the model and of a last-week naive forecast after ``cutoff``.

    One row per clinic: mae_model, mae_naive (repeat the last week).
    """
    daily = daily_clinic_counts(visits)
    fc = fit_and_forecast(daily, horizon_days, half_life, cutoff)
    actual = daily.select(F.col("poli").alias("poli_tujuan"), "tanggal", "kunjungan")
    naive = daily.select(
        F.col("poli").alias("poli_tujuan"), F.date_add("tanggal", 7).alias("tanggal"), F.col("kunjungan").alias("_naive")
    ).where(F.col("tanggal") <= F.date_add(F.lit(cutoff).cast("date"), 7))
    naive = naive.union(
        naive.select("poli_tujuan", F.date_add("tanggal", 7).alias("tanggal"), "_naive")
    ).union(naive.select("poli_tujuan", F.date_add("tanggal", 14).alias("tanggal"), "_naive")).union(
        naive.select("poli_tujuan", F.date_add("tanggal", 21).alias("tanggal"), "_naive")
    )
    j = fc.join(actual, ["poli_tujuan", "tanggal"], "left").join(naive, ["poli_tujuan", "tanggal"], "left")
    j = j.withColumn("kunjungan", F.coalesce("kunjungan", F.lit(0)))
    return j.groupBy("poli_tujuan").agg(
        F.avg(F.abs(F.col("perkiraan") - F.col("kunjungan"))).alias("mae_model"),
        F.avg(F.abs(F.coalesce("_naive", F.lit(0)) - F.col("kunjungan"))).alias("mae_naive"),
    )
