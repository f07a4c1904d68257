import pytest
from pyspark.sql import functions as F

from klinika import jobs
from klinika.operators.enrich import with_diagnosis, with_medicine, with_patient
from klinika.plans.mart import build_mart, privacy_violations
from klinika.plans.sql import load
from klinika.schemas import MART_COLUMNS, MEDICINE_LOOKUP_SCHEMA, PATIENT_SCHEMA, SYMPTOM_LOOKUP_SCHEMA, VISIT_SCHEMA
from tests.helpers import bag, duck

# Small made-up registrations, patients and lookups with deliberate misses,
# NULL keys, keys differing in case or trailing space, and repeated keys.
VISITS = [
    ("R1", "P1", "c", "m", None, "batuk"),
    ("R2", "P2", "c", "m", None, "Batuk"),
    ("R3", None, "c", "m", None, "batuk "),
    ("R4", "P9", "c", "m", None, None),
    ("R5", "P3", "c", "m", None, "pusing"),
    ("R5", "P3", "c", "m", None, "pusing"),
]
PATIENTS = [
    ("P1", "Ana", 30, "Perempuan", "K", "J", "0812345678", "ana@mail.test"),
    ("P2", "Budi", 40, "Laki-laki", "K", "J", None, "budi"),
    ("P3", "Cici", 50, "Perempuan", "K", "J", "7", "c@x.test"),
    ("P3", "Cici", 51, "Perempuan", "K", "J", "7", "c@x.test"),
    (None, "Nul", 1, "L", "K", "J", "1", "n@x.test"),
]
SYMPTOMS = [("batuk", "flu"), ("pusing", "migrain"), ("pusing", "tensi"), (None, "kosong")]
MEDICINES = [("flu", "obat1"), ("migrain", "obat2"), ("migrain", "obat3"), ("tensi", "obat4"), (None, "obat0")]


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(VISITS, VISIT_SCHEMA),
        spark.createDataFrame(PATIENTS, PATIENT_SCHEMA),
        spark.createDataFrame(SYMPTOMS, SYMPTOM_LOOKUP_SCHEMA),
        spark.createDataFrame(MEDICINES, MEDICINE_LOOKUP_SCHEMA),
    )


def test_join_edge_cases(tables):
    v, p, s, m = tables
    wp = with_patient(v, p).collect()
    assert len(wp) == 8  # R1-R4 once each; R5 twice, each matching two P3 rows
    assert {r.id_pendaftaran for r in wp if r.nama_pasien is None} == {"R3", "R4"}
    wd = {(r.id_pendaftaran, r.diagnosis) for r in with_diagnosis(v, s).collect()}
    assert ("R2", None) in wd and ("R3", None) in wd and ("R4", None) in wd
    wm = with_medicine(v, s, m).collect()
    # R5 (twice): two diagnoses with two and one medicines -> 3 rows each
    assert sum(1 for r in wm if r.id_pendaftaran == "R5") == 6
    assert all(r.obat is None for r in wm if r.diagnosis is None)


def test_mart_shape_and_masks(tables):
    mart = build_mart(*tables)
    assert mart.columns == MART_COLUMNS
    rows = mart.collect()
    assert len(rows) == 4 + 2 * 2 * 3  # R5: 2 visits x 2 patients x 3 medicines
    r1 = next(r for r in rows if r.id_pendaftaran == "R1")
    assert r1.nomor_telepon == "+62**********78" and r1.email == "ana*********@mail.test"
    assert privacy_violations(mart).count() == 0


def test_empty_visits_keep_columns(spark, tables):
    _, p, s, m = tables
    empty = spark.createDataFrame([], VISIT_SCHEMA).withColumn("extra", F.lit(1))
    mart = build_mart(empty, p, s, m)
    assert mart.columns == MART_COLUMNS and mart.count() == 0


def test_empty_lookup_keeps_all_visits(spark, tables):
    v, p, _, m = tables
    mart = build_mart(v, p, spark.createDataFrame([], SYMPTOM_LOOKUP_SCHEMA), m)
    assert mart.where(F.col("diagnosis").isNotNull()).count() == 0
    assert mart.count() == with_patient(v, p).count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mart_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = bag(jobs.build_mart(spark, d).collect())
    assert got == bag(duck(d).sql(load("build_mart")).fetchall())


def test_plan_broadcasts_lookups_and_has_no_python(spark, small_dir):
    plan = jobs.build_mart(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
