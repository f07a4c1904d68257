from collections import Counter

import pytest

from klinika import jobs
from klinika.plans import reports, synth
from klinika.plans.mart import build_mart
from klinika.sources.tables import read_table
from tests.helpers import bag


def land(spark, data_dir, folder, pieces):
    files = read_table(spark, data_dir, "berkas_pendaftaran")
    files.repartitionByRange(pieces, "diterima_pada", "nama_berkas").write.parquet(folder)


def test_clinic_day_counts_of_a_table_stored_as_a_folder(spark, scratch, small_dir):
    files = read_table(spark, small_dir, "berkas_pendaftaran")
    files.repartition(3).write.parquet(scratch + "/tables/berkas_pendaftaran.parquet")
    found = jobs.stream_clinic_day_counts(spark, scratch + "/tables").collect()
    assert found and bag(found) == bag(jobs.stream_clinic_day_counts(spark, small_dir).collect())


def test_enrichment_of_tables_stored_as_folders(spark, scratch, small_dir):
    for name in ("berkas_pendaftaran", "data_pasien", "gejala_to_diagnosis", "diagnosis_to_obat", "data_pendaftaran"):
        read_table(spark, small_dir, name).repartition(2).write.parquet(f"{scratch}/tables/{name}.parquet")
    found = jobs.stream_enriched_visits(spark, scratch + "/tables").collect()
    assert found and bag(found) == bag(jobs.stream_enriched_visits(spark, small_dir).collect())


def test_generators_reproducible_and_well_formed(spark):
    a = synth.generate_patients(spark, 500, seed=3, partitions=1).collect()
    b = synth.generate_patients(spark, 500, seed=3, partitions=6).collect()
    c = synth.generate_patients(spark, 500, seed=4).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert [r.id_pasien for r in sorted(a, key=lambda r: int(r.id_pasien[1:]))][:2] == ["P001", "P002"]
    for r in a:
        assert 20 <= r.umur <= 65 and r.jenis_kelamin in synth.SEXES and r.kecamatan in synth.DISTRICTS
        assert r.email == r.nama_lengkap.lower().replace(" ", ".") + "@email.com"
        assert all(v is not None for v in r)
    v1 = synth.generate_visits(spark, partitions=1).collect()
    v2 = synth.generate_visits(spark, partitions=5, block_rows=4).collect()
    assert sorted(v1) == sorted(v2) and len(v1) == 1200
    ks = sorted(int(r.id_pendaftaran[11:]) for r in v1)
    assert ks == list(range(1, 1201))
    last = max(r.tanggal_pendaftaran for r in v1)
    assert str(last) >= "2024-02-29" and str(last) <= "2024-04-29"
    per_day = Counter(r.tanggal_pendaftaran for r in v1)
    assert all(10 <= n <= 20 for d, n in per_day.items() if d != last)
    for r in v1:
        assert r.gejala in synth.CLINIC_SYMPTOMS[r.poli_tujuan]
        assert r.id_pendaftaran[3:11] == r.tanggal_pendaftaran.strftime("%Y%m%d")
        assert r.id_pasien == "P%03d" % int(r.id_pendaftaran[11:])


def test_identity_clusters_union_find(spark, odd_dir):
    import re

    p = read_table(spark, odd_dir, "data_pasien")
    got = {r.id_pasien: r.kelompok for r in reports.patient_identity_clusters(p).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in p.collect():
        parent.setdefault(r.id_pasien, r.id_pasien)
        keys = []
        if r.nomor_telepon is not None:
            d = re.sub(r"[^0-9]", "", r.nomor_telepon)
            d = "0" + d[2:] if d.startswith("62") else d
            if 10 <= len(d) <= 13:
                keys.append("t" + d)
        if r.email is not None:
            e = r.email.strip().lower()
            if re.fullmatch(r"[^@]+@[^@]+", e, re.S):
                keys.append("e" + e)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.id_pasien)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.id_pasien
    assert got == {x: find(x) for x in parent}
