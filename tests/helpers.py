"""Shared helpers: multiset comparison of Spark results with DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "data_pendaftaran",
    "data_pasien",
    "gejala_to_diagnosis",
    "diagnosis_to_obat",
    "etl_logs",
    "berkas_pendaftaran",
    "berkas_pasien",
    "peta_ejaan",
    "pengiriman_berkas",
    "daftar_kecamatan",
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
