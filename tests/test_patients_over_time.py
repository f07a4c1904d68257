"""Patterns, private and estimated counts, and senders' reports against plain versions."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from klinika import jobs
from klinika.plans import counts, episodes, patterns
from klinika.sources.tables import read_table
from tests.helpers import duck
from tests.plain_ingest import _records


def patient_rows(folder, columns):
    return duck(folder).sql(
        f"SELECT DISTINCT {columns} FROM data_pendaftaran LEFT JOIN gejala_to_diagnosis USING (gejala) WHERE id_pasien <> 'P000'"
    ).fetchall()


def frequent(extend, holds, least, total):
    """All patterns with a share of at least one in ``least``, grown one step at a time."""
    found, grown = {}, [()]
    while grown:
        new = {p: holds(p) for g in grown for p in extend(g)}
        grown = [p for p, n in new.items() if n * least >= total]
        found |= {p: new[p] for p in grown}
    return found


def test_diagnoses_found_together(spark, odd_dir):
    own = defaultdict(set)
    for patient, diagnosis in patient_rows(odd_dir, "id_pasien, diagnosis"):
        if diagnosis is not None:
            own[patient].add(diagnosis)
    items = sorted(set().union(*own.values()))
    want = frequent(lambda p: [(*p, i) for i in items if not p or i > p[-1]], lambda p: sum(s.issuperset(p) for s in own.values()), 100, len(own))
    found = {tuple(r.diagnosis): r for r in jobs.diagnoses_found_together(spark, odd_dir).collect()}
    assert {p: r.pasien for p, r in found.items()} == {p: n for p, n in want.items() if len(p) > 1} != {}
    for p, r in found.items():
        chance = 1.0
        for i in p:
            chance *= want[i,] / len(own)
        assert r.pangsa == pytest.approx(want[p] / len(own)) and r.rasio == pytest.approx(want[p] / len(own) / chance)


def test_clinic_pathways(spark, odd_dir):
    days = defaultdict(lambda: defaultdict(set))
    for patient, day, clinic in patient_rows(odd_dir, "id_pasien, tanggal_pendaftaran, poli_tujuan"):
        if day is not None and clinic is not None:
            days[patient][day].add(clinic)
    ways = [[own[d] for d in sorted(own)] for own in days.values()]

    def follows(way, path):
        at = iter(way)
        return all(any(clinic in day for day in at) for clinic in path)

    followers = {(): ways}

    def number(path):
        followers[path] = [way for way in followers[path[:-1]] if follows(way, path)]
        return len(followers[path])

    items = sorted({c for way in ways for day in way for c in day})
    want = frequent(lambda p: [(*p, i) for i in items if not p or i != p[-1]], number, 100, len(ways))
    found = jobs.clinic_pathways(spark, odd_dir).collect()
    assert {tuple(r.jalur): r.pasien for r in found} == {p: n for p, n in want.items() if len(p) > 1} != {}
    assert all(r.pangsa == pytest.approx(r.pasien / len(ways)) for r in found)


def test_private_counts(spark, odd_dir):
    visits, patients, districts = (read_table(spark, odd_dir, t) for t in ("data_pendaftaran", "data_pasien", "daftar_kecamatan"))
    months = ["2024-01-01", "2024-02-01", "2024-06-01"]

    def release(visits, seed, epsilon):
        rows = counts.private_district_counts(visits, patients, districts, months, seed, epsilon).collect()
        return {(str(r.bulan), r.kecamatan): r.pasien for r in rows}

    names = {r.kecamatan for r in districts.collect() if r.kecamatan is not None}
    home = {}
    for r in patients.collect():
        fits = [n for n in names if r.kecamatan is not None and n.lower().strip() == r.kecamatan.lower().strip()]
        home[r.id_pasien] = min([*fits, *filter(None, [home.get(r.id_pasien)])], default=None)
    seen = {(str(r.tanggal_pendaftaran)[:7] + "-01", r.id_pasien) for r in visits.collect()}
    true = Counter((m, home.get(p)) for m, p in seen)
    exact = release(visits, "made up for the test", 1e6)
    assert exact == {(m, n): true[m, n] for m in months for n in names}
    noisy = release(visits, "made up for the test", 1)
    assert noisy == release(visits.repartition(7), "made up for the test", 1) != release(visits, "another", 1)
    noise = [noisy[k] - n for k, n in exact.items()]
    # The expected size of the noise is close to months / epsilon.
    assert 2 < sum(map(abs, noise)) / len(noise) < 4.5 and min(noise) < 0 < max(noise)
    with pytest.raises(ValueError):
        release(visits, "", 1)


def test_deliveries(spark, odd_dir):
    audit = {(r.jenis, r.nama_berkas): r for r in jobs.file_ingest_audit(spark, odd_dir).collect()}
    notes = {r.nama_berkas: r for r in read_table(spark, odd_dir, "pengiriman_berkas").collect()}
    want = {}
    for key, r in audit.items():
        note = notes.get(key[1])
        told = note.jumlah_catatan if note else None
        if r.rusak:
            status = "rusak"
        elif note is None:
            status = "tanpa_pemberitahuan"
        elif told is not None and told != r.catatan:
            status = "kurang" if r.catatan < told else "lebih"
        else:
            status = "ditolak_sebagian" if r.diterima < r.catatan else "sesuai"
        days = (r.diterima_pada.date() - note.dikirim_pada.date()).days if note and note.dikirim_pada else None
        want[key] = (status, days, told, note and note.pengirim, r.catatan, r.diterima)
    received = {name for _, name in audit}
    want |= {(None, n): ("tidak_diterima", None, r.jumlah_catatan, r.pengirim, None, None) for n, r in notes.items() if n not in received}
    found = jobs.delivery_reconciliation(spark, odd_dir).collect()
    assert len(found) == len(want)
    assert {(r.jenis, r.nama_berkas): (r.status, r.hari, r.jumlah_catatan, r.pengirim, r.catatan, r.diterima) for r in found} == want


def test_formats_of_senders(spark, odd_dir):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    sender = {r.nama_berkas: r.pengirim for r in read_table(spark, odd_dir, "pengiriman_berkas").collect()}
    found, totals = defaultdict(list), defaultdict(list)
    for kind in ("pendaftaran", "pasien"):
        for f in read_table(spark, odd_dir, f"berkas_{kind}").collect():
            for fine, record in _records(f.isi)[2]:
                if fine and isinstance(record, dict):
                    own = (kind, sender.get(f.nama_berkas))
                    totals[own].append(f.diterima_pada)
                    for key, value in record.items():
                        found[*own, key, kinds[type(value)]].append(f.diterima_pada)
    want = {k: (len(t), len(totals[k[:2]]), min(t), max(t), max(totals[k[:2]])) for k, t in found.items()}
    rows = jobs.sender_format_history(spark, odd_dir).collect()
    assert {(r.jenis, r.pengirim, r.kunci, r.tipe): (r.catatan, r.dari, r.pertama, r.terakhir, r.terakhir_kirim) for r in rows} == want


def test_empty_tables(spark, odd_dir):
    visits, lookup = (read_table(spark, odd_dir, t) for t in ("data_pendaftaran", "gejala_to_diagnosis"))
    none = visits.limit(0)
    assert episodes.care_episodes(none, lookup).isEmpty() and patterns.clinic_pathways(none).isEmpty()
    assert patterns.diagnoses_found_together(none, lookup).isEmpty()
    assert episodes.return_times(none, lookup, dt.date(2024, 1, 1), dt.date(2024, 6, 30)).isEmpty()
