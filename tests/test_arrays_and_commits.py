"""Array files of any size, and commits that stop or overlap. All input is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from klinika.operators import components
from klinika.operators.components import link_components
from klinika.plans.forecast import fit_and_forecast
from klinika.plans.reports import email_class, phone_class, registration_id_check
from klinika.session import scratch_folder
from klinika.sources import json_files

GOOD = '{"Pendaftaran ID": "REG20240101001", "Gejala": "x"}'


def ingest(spark, texts):
    files = spark.createDataFrame([(f"f{k}", None, t) for k, t in enumerate(texts)], "nama_berkas string, diterima_pada timestamp, isi string")
    accepted, rejected = json_files.ingest(files, "pendaftaran")
    return (
        sorted((r.nama_berkas, r.urutan) for r in accepted.collect()),
        sorted((r.nama_berkas, r.urutan or 0, r.mentah) for r in rejected.collect()),
    )


def test_array_elements_stay_as_received(spark):
    twice = '{"Pendaftaran ID": "a", "Gejala": "x", "Gejala": "y"}'
    odd = '{"Pendaftaran ID": 1.50, "Gejala":"]},{[", "A": [1e2, {"b": []}]}'
    accepted, rejected = ingest(spark, [f"[{GOOD},\n {twice}, {odd}, \"text\"]", f"[{GOOD}] more", f"[{GOOD}, ", "[]", f"[{GOOD} {GOOD}]"])
    assert accepted == [("f0", 1)]
    assert rejected == [("f0", 2, twice), ("f0", 3, odd), ("f0", 4, '"text"'), ("f1", 0, f"[{GOOD}] more"), ("f2", 0, f"[{GOOD}, "), ("f4", 0, f"[{GOOD} {GOOD}]")]


def test_array_larger_than_a_variant(spark):
    record = '{"Pendaftaran ID": "REG20240101001", "Gejala": "' + "x" * 4000 + '"}'
    n = 135 * 2**20 // len(record)
    # Depends on a column, so that the text doesn't become part of the plan.
    text = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit(record), F.col("id").cast("int") + n), ","), F.lit("]"))
    folder = scratch_folder(spark, "test")
    spark.range(1).select(F.lit("f").alias("nama_berkas"), F.current_timestamp().alias("diterima_pada"), text.alias("isi")).write.parquet(folder)
    files = spark.read.parquet(folder)
    assert json_files.ingest(files, "pendaftaran")[0].count() == n


def test_long_chain_of_links(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in link_components(links).collect()} == {0}


def test_passes_over_links_shrink(spark, monkeypatch):
    sizes = []
    merges = components._merges
    monkeypatch.setattr(components, "_merges", lambda links, turn: sizes.append(links.count()) or merges(links, turn))
    # Two long chains, numbered in a mixed order.
    links = spark.range(4000).where("id % 2000 < 1999").selectExpr("id * 7 % 4001 AS a", "(id + 1) * 7 % 4001 AS b")
    found = link_components(links).groupBy("component").count().collect()
    smallest = [min(i * 7 % 4001 for i in part) for part in (range(2000), range(2000, 4000))]
    assert sorted(found) == sorted((s, 2000) for s in smallest)
    assert sum(sizes) < 4 * sizes[0]


def test_formats_end_with_the_text(spark):
    row = spark.createDataFrame([("0812345678901\n", "a@b.c\n")], "p string, e string")
    assert tuple(row.select(phone_class(F.col("p")), email_class(F.col("e"))).first()) == ("lain", "tidak_valid")
    visits = spark.createDataFrame([("REG20240101001\n", "2024-01-01")], "id_pendaftaran string, tanggal_pendaftaran string")
    assert registration_id_check(visits.withColumn("tanggal_pendaftaran", F.to_date("tanggal_pendaftaran"))).count() == 1


def test_all_clinics_are_forecast_from_the_last_day(spark):
    days = spark.range(60).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("tanggal"))
    closed = days.where("tanggal < '2024-01-20'").select(F.lit("closed").alias("poli"), "tanggal", F.lit(10).alias("kunjungan"))
    new = days.where("tanggal > '2024-02-20'").select(F.lit("new").alias("poli"), "tanggal", F.lit(10).alias("kunjungan"))
    found = fit_and_forecast(closed.unionByName(new), 7).groupBy("poli_tujuan").agg(F.min("tanggal"), F.avg("perkiraan")).collect()
    by = {r[0]: r for r in found}
    assert str(by["closed"][1]) == str(by["new"][1]) == "2024-03-01"
    assert by["new"][2] == pytest.approx(10) and by["closed"][2] < 5
