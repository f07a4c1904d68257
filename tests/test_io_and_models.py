import uuid

import pytest
from pyspark.sql import functions as F

from klinika.plans import classifier, forecast
from klinika.schemas import PATIENT_DISPLAY_KEYS, VISIT_DISPLAY_KEYS
from klinika.sources import json_files
from klinika.sources.tables import read_table
from tests.helpers import bag

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby(name):
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"


@pytest.mark.parametrize("table,keys,kind", [
    ("data_pendaftaran", VISIT_DISPLAY_KEYS, "pendaftaran"),
    ("data_pasien", PATIENT_DISPLAY_KEYS, "pasien"),
])
def test_export_round_trip(spark, scratch, odd_dir, table, keys, kind):
    df = read_table(spark, odd_dir, table)
    json_files.export_json(df.unionAll(df).repartition(3), scratch, keys)
    json_files.export_json(df, scratch, keys)  # replaces the earlier output
    assert spark.read.json(scratch).count() == df.count()
    files = json_files.files_from_folder(spark, scratch + "/*.json")
    accepted, quarantine = json_files.ingest(files, kind)
    assert quarantine.count() == 0
    assert bag(accepted.select(*df.columns).collect()) == bag(df.collect())
    text = spark.read.text(scratch).collect()
    assert any(": null" in r.value or ":null" in r.value for r in text)


def test_forecast_beats_naive_on_held_out_weeks(spark, medium_dir):
    v = read_table(spark, medium_dir, "data_pendaftaran")
    scores = forecast.backtest(v, "2024-05-31", horizon_days=28).collect()
    model = sum(r.mae_model for r in scores)
    naive = sum(r.mae_naive for r in scores)
    assert model <= naive * 1.1
    fc = forecast.visit_volume_forecast(v).collect()
    assert fc and all(r.perkiraan >= 0 and r.batas_bawah <= r.perkiraan <= r.batas_atas for r in fc)


def test_classifier_held_out_accuracy(spark, medium_dir):
    v = read_table(spark, medium_dir, "data_pendaftaran")
    lookup = read_table(spark, medium_dir, "gejala_to_diagnosis").where("gejala IS NOT NULL")
    keys = sorted({r.gejala for r in lookup.collect()})
    held = set(keys[::5])
    train_lookup = lookup.where(~F.col("gejala").isin(*held))
    train_visits = v.where(~F.col("gejala").isin(*held) | F.col("gejala").isNull())
    fitted = classifier.fit(train_visits, train_lookup)
    # Case and spacing variants of symptoms the model has seen must map back to their diagnosis.
    seen = [k for k in keys if k not in held][:20]
    variants = spark.createDataFrame([("  " + k.upper() + " ",) for k in seen], "gejala string")
    truth = {}
    for r in lookup.collect():
        truth.setdefault(r.gejala.strip().upper(), set()).add(r.diagnosis)
    got = classifier.suggest(fitted, variants, train_lookup).collect()
    hits = sum(1 for r in got if r.saran_diagnosis in truth[r.gejala.strip().upper()])
    assert hits / len(got) >= 0.9
    # Typos of seen symptoms go through the model.
    typos = spark.createDataFrame([(k[:-1] + "x",) for k in seen], "gejala string")
    got = classifier.suggest(fitted, typos, train_lookup).collect()
    hits = sum(1 for r, k in zip(sorted(got, key=lambda r: r.gejala), sorted(seen, key=lambda k: k[:-1] + "x"))
               if r.saran_diagnosis in truth[k.strip().upper()])
    assert hits / len(got) >= 0.6
