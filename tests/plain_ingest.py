"""A plain-Python statement of the file-ingest rules, used to check the Spark parser.

It handles one file at a time with the standard ``json`` module and is only
meant for the small tables the tests use.
"""

from __future__ import annotations

import datetime as dt
import json
import re

VISIT_KEYS = {
    "Pendaftaran ID": "id_pendaftaran",
    "Pasien ID": "id_pasien",
    "Poli Tujuan": "poli_tujuan",
    "Metode Pembayaran": "metode_pembayaran",
    "Tanggal Pendaftaran": "tanggal_pendaftaran",
    "Gejala": "gejala",
}
PATIENT_KEYS = {
    "ID Pasien": "id_pasien",
    "Nama Lengkap": "nama_lengkap",
    "Umur": "umur",
    "Jenis Kelamin": "jenis_kelamin",
    "Kecamatan": "kecamatan",
    "Pekerjaan": "pekerjaan",
    "Nomor Telepon": "nomor_telepon",
    "Email": "email",
}


def _records(isi: str):
    """(form, broken, [raw record texts or parsed values])."""
    if isi.lstrip().startswith("["):
        try:
            arr = json.loads(isi)
        except ValueError:
            return "array", True, []
        return "array", False, [(True, e) for e in arr]
    out = []
    for line in isi.split("\n"):
        if line.strip() == "":
            continue
        try:
            out.append((True, json.loads(line)))
        except ValueError:
            out.append((False, None))
    return "lines", False, out


def _accept(obj, keys: dict[str, str]):
    if not isinstance(obj, dict):
        return None
    id_key = next(iter(keys))
    if not isinstance(obj.get(id_key), str):
        return None
    row = {}
    for display, col in keys.items():
        x = obj.get(display)
        if col == "umur":
            if x is not None and (isinstance(x, bool) or not isinstance(x, int) or not -(2**31) <= x < 2**31):
                return None
        elif x is not None and not isinstance(x, str):
            return None
        if col == "tanggal_pendaftaran" and x is not None:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
                return None
            try:
                x = dt.date.fromisoformat(x)
            except ValueError:
                return None
        row[col] = x
    return row


def ingest_rows(files, kind: str):
    """files: iterable of (nama_berkas, diterima_pada, isi). Returns (accepted rows, audit rows)."""
    keys = VISIT_KEYS if kind == "pendaftaran" else PATIENT_KEYS
    accepted, audit = [], []
    for name, received, isi in files:
        form, broken, recs = _records(isi)
        ok = 0
        for i, (parsed, obj) in enumerate(recs, start=1):
            row = _accept(obj, keys) if parsed else None
            if row is not None:
                ok += 1
                accepted.append((name, i, received, *row.values()))
        audit.append((kind, name, received, form, broken, len(recs), ok, len(recs) - ok))
    return accepted, audit
