"""Patient records over time and across ids, dossiers and the research release, against plain Python."""

from collections import Counter, defaultdict

from klinika import jobs
from klinika.plans import refresh
from tests.helpers import bag


def _low(row):
    return tuple((v is not None, v) for v in row)


def test_details_as_of_the_visit(spark, odd_dir):
    records = jobs.ingest_patient_files(spark, odd_dir).collect()
    visits = jobs.merge_visit_files(spark, odd_dir).collect()
    stored = defaultdict(list)
    for p in jobs.masked_patients(spark, odd_dir).collect():
        stored[p.id_pasien].append(p.nama_pasien)
    by_id = defaultdict(list)
    for r in records:
        by_id[r.id_pasien].append(r)
    expected = set()
    for v in visits:
        past = [r for r in by_id[v.id_pasien] if v.tanggal_pendaftaran and r.diterima_pada.date() <= v.tanggal_pendaftaran]
        if past:
            names = [max(past, key=lambda r: (r.diterima_pada, r.nama_berkas, r.urutan)).nama_lengkap]
        else:
            names = stored.get(v.id_pasien) or [None]
        expected |= {(v.id_pendaftaran, v.tanggal_pendaftaran, v.id_pasien, n) for n in names}
    found = jobs.mart_as_of_visit(spark, odd_dir).collect()
    assert {(r.id_pendaftaran, r.tanggal_pendaftaran, r.id_pasien, r.nama_pasien) for r in found} == expected


def test_one_current_record_per_person(spark, odd_dir):
    records = {}
    for r in jobs.ingest_patient_files(spark, odd_dir).collect():
        order = (r.diterima_pada, r.nama_berkas, r.urutan)
        if r.id_pasien not in records or order > records[r.id_pasien][0]:
            records[r.id_pasien] = (order, r)
    best = {}
    found = jobs.patient_merge_by_identity(spark, odd_dir).collect()
    group = {r.id_pasien: r.kelompok for r in found}
    assert len(group) == len(found)
    for p in jobs.merge_patient_files(spark, odd_dir).collect():
        received = records.get(p.id_pasien)
        age = (received is not None, received[0] if received else (), len(p.id_pasien), p.id_pasien, _low(p[1:]))
        best[group[p.id_pasien]] = max(best.get(group[p.id_pasien], ((False,), None)), (age, tuple(p[1:])), key=lambda x: x[0])
    assert {r.id_pasien: tuple(r[2:]) for r in found} == {i: best[g][1] for i, g in group.items()}


def test_dossiers_hold_each_distinct_visit(spark, odd_dir):
    profiles, visits, treatments = defaultdict(set), defaultdict(set), defaultdict(set)
    for p in jobs.masked_patients(spark, odd_dir).collect():
        profiles[p.id_pasien].add(tuple(p[1:]))
    for v in jobs.visits_with_medicine(spark, odd_dir).collect():
        visits[v.id_pasien].add((v.tanggal_pendaftaran, v.id_pendaftaran, v.poli_tujuan, v.metode_pembayaran, v.gejala))
        if v.diagnosis is not None:
            treatments[v.gejala].add((v.diagnosis, v.obat))
    found = {r.id_pasien: r for r in jobs.patient_dossiers(spark, odd_dir).collect()}
    assert set(found) == set(profiles) - {"P000"}
    for name, r in found.items():
        assert [tuple(p) for p in r.profil] == sorted(profiles[name], key=_low)
        assert [tuple(v)[:5] for v in r.kunjungan] == sorted(visits[name], key=_low)
        assert all([tuple(t) for t in v.terapi] == sorted(treatments[v.gejala], key=_low) for v in r.kunjungan)


def test_release_hides_small_profiles(spark, small_dir):
    from klinika.plans.reports import age_band

    k = 5
    mart = jobs.build_mart(spark, small_dir)
    rest = [(r, [r.band, r.jenis_kelamin, r.kecamatan, r.pekerjaan]) for r in mart.withColumn("band", age_band(mart.usia)).collect()]
    expected = Counter()
    for hidden in (None, 3, 2):
        patients = defaultdict(set)
        for r, profile in rest:
            if hidden:
                profile[hidden] = "*"
            patients[tuple(profile)] |= {r.id_pasien} - {None}
        for r, profile in rest:
            if len(patients[tuple(profile)]) >= k:
                month = r.tanggal_pendaftaran and r.tanggal_pendaftaran.replace(day=1)
                expected[(month, *profile, r.poli_tujuan, r.metode_pembayaran, r.diagnosis, r.obat)] += 1
        rest = [x for x in rest if len(patients[tuple(x[1])]) < k]
    assert bag(jobs.anonymised_mart_release(spark, small_dir, k).collect()) == expected


def test_month_slices_make_up_the_mart(spark, odd_dir):
    store = jobs.warehouse(spark, odd_dir, "slices")
    whole = jobs.build_mart(spark, odd_dir)
    refresh.store_mart_by_month(store, whole)
    rows = whole.collect()
    months = {r.tanggal_pendaftaran and r.tanggal_pendaftaran.replace(day=1) for r in rows}
    slices = Counter()
    for month in months:
        found = refresh.mart_month_slice(store, month.isoformat() if month else refresh.UNDATED).collect()
        assert {r.bulan for r in found} == {month}
        slices += bag(r[1:] for r in found)
    assert slices == bag(rows)
    assert refresh.mart_month_slice(store, "1890-01-01").isEmpty()
    refresh.store_mart_by_month(store, whole.limit(1))
    assert refresh.mart_month_slice(store).count() == 1
