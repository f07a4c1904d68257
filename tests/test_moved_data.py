"""Plans and files of large jobs: what is shuffled, stored and grouped."""

import re

from klinika import jobs
from klinika.plans import mart, reports
from klinika.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_compared_by_their_digests(spark):
    schema = "id_pendaftaran string, a string, b string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), ("2", "x", "y"), ("3", "a", "1:b")], schema)
    new = spark.createDataFrame([("1", None, "x"), ("2", "x", "y"), ("3", "a", "1:b"), ("4", None, None)], schema)
    compared = mart.row_multiset_diff(old, new)
    assert tuple(compared.first()) == (4, 4, 2, 2)
    assert re.findall(r"Aggregate \[(\w+)#\d+\]", plan_of(compared)) == ["_row"]


def test_changed_registrations_are_found_by_digests(spark):
    schema = "id_pendaftaran string, a string, b string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), ("2", "x", "y"), (None, "a", "b")], schema)
    new = spark.createDataFrame([("1", None, "x"), ("2", "x", "y"), ("4", None, None), (None, "a", "b")], schema)
    report = mart.change_report(old, new)
    assert {tuple(r) for r in report.collect()} == {("1", 1, 1, "berubah"), ("2", 2, 1, "berubah"), ("4", 0, 1, "baru")}
    assert re.search(r"Aggregate \[id_pendaftaran#\d+, _row#\d+\]", plan_of(report))


def test_patient_summary_spreads_rows_before_grouping(spark, small_dir):
    assert "RepartitionByExpression" in plan_of(reports.patient_visit_summary(read_table(spark, small_dir, "data_pendaftaran")))


def test_rollup_spreads_rows_before_grouping(spark, small_dir):
    assert "RepartitionByExpression" in plan_of(jobs.clinic_district_rollup(spark, small_dir))


def test_records_at_visits_are_computed_once(spark, small_dir):
    assert plan_of(jobs.mart_as_of_visit(spark, small_dir)).count("Window [") == 1
