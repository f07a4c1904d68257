import os
import time

import pytest
from pyspark.sql import functions as F

from klinika.functions.keys import date_month, id_month
from klinika.plans.mart import build_mart


def test_only_real_months_become_partitions(spark):
    ids = ["REG20240305001", "REG20241305001", "REG99990105001", "REG2024", "x", None]
    found = spark.createDataFrame([(i,) for i in ids], "i string").select(id_month(F.col("i"))).collect()
    assert [r[0] for r in found] == ["202403", "lain", "lain", "lain", "lain", "lain"]
    days = spark.sql("SELECT explode(array(DATE'2024-12-31', DATE'0024-12-31', NULL)) AS d").select(date_month(F.col("d")))
    assert [r[0] for r in days.collect()] == ["202412", "lain", "lain"]
