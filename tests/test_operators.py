from collections import Counter, defaultdict

from pyspark.sql import functions as F

from klinika import jobs
from klinika.operators.dedupe import dedupe, duplicates
from klinika.operators.numbering import number_rows
from klinika.plans import reports
from klinika.schemas import VISIT_COLUMNS
from klinika.sources.tables import read_table
from tests.helpers import bag


def _key(v):
    return (v is not None, v)


def test_number_rows_matches_sorted_order(spark, odd_dir):
    v = read_table(spark, odd_dir, "data_pendaftaran").where(F.col("tanggal_pendaftaran").isNotNull())
    order = ["tanggal_pendaftaran", "id_pendaftaran"] + [c for c in VISIT_COLUMNS if c not in ("tanggal_pendaftaran", "id_pendaftaran")]
    for parts in (1, 3, 7):
        got = number_rows(v, order, partitions=parts).collect()
        got.sort(key=lambda r: r.urutan)
        assert [r.urutan for r in got] == list(range(1, len(got) + 1))
        rows = [tuple(r[c] for c in order) for r in got]
        assert rows == sorted(rows, key=lambda t: tuple(_key(x) for x in t))


def test_first_rows_is_prefix_of_numbering(spark, small_dir):
    full = {r.urutan: tuple(r) for r in jobs.number_visits(spark, small_dir).collect()}
    cap = jobs.first_visits_cap(spark, small_dir).collect()
    assert len(cap) == min(1200, len(full))
    assert all(full[r.urutan] == tuple(r) for r in cap)


def test_dedupe_and_duplicates_brute_force(spark, odd_dir):
    p = read_table(spark, odd_dir, "data_pasien")
    rows = p.collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id_pasien].append(tuple(r))
    clean, quarantine = dedupe(p, "id_pasien")
    assert bag(clean.collect()) == Counter(vs[0] for vs in by_id.values() if len(set(vs)) == 1)
    assert bag(quarantine.collect()) == Counter(x for vs in by_id.values() if len(set(vs)) > 1 for x in vs)
    dup = {r.id_pasien: (r.baris, r.versi) for r in duplicates(p, "id_pasien").collect()}
    assert dup == {k: (len(vs), len(set(vs))) for k, vs in by_id.items() if len(vs) > 1}


def test_stratified_sample_bounds_and_determinism(spark, medium_dir):
    v = read_table(spark, medium_dir, "data_pendaftaran")
    a = reports.stratified_sample(v, 0.01, seed=7)
    b = reports.stratified_sample(v.repartition(5), 0.01, seed=7)
    c = reports.stratified_sample(v, 0.01, seed=8)
    assert bag(a.collect()) == bag(b.collect()) and bag(a.collect()) != bag(c.collect())
    n = {r.poli_tujuan: r.n for r in v.where("poli_tujuan IS NOT NULL").groupBy("poli_tujuan").agg(F.countDistinct("id_pendaftaran").alias("n")).collect()}
    drawn = {r.poli_tujuan: r.n for r in a.groupBy("poli_tujuan").agg(F.countDistinct("id_pendaftaran").alias("n")).collect()}
    for clinic, total in n.items():
        k = drawn.get(clinic, 0)
        assert abs(k - total * 0.01) <= 4 * (total * 0.01 * 0.99) ** 0.5 + 1


def test_approximations_within_bounds(spark, medium_dir):
    est = jobs.approx_distinct_patients_clinic_month(spark, medium_dir).collect()
    v = read_table(spark, medium_dir, "data_pendaftaran").where(
        "poli_tujuan IS NOT NULL AND tanggal_pendaftaran IS NOT NULL AND id_pasien IS NOT NULL"
    )
    exact = {(r[0], r[1]): r[2] for r in v.groupBy("poli_tujuan", F.trunc("tanggal_pendaftaran", "month")).agg(F.countDistinct("id_pasien")).collect()}
    assert {(r.poli_tujuan, r.bulan) for r in est} == set(exact)
    assert all(abs(r.pasien_perkiraan - exact[(r.poli_tujuan, r.bulan)]) <= 0.05 * exact[(r.poli_tujuan, r.bulan)] for r in est)
    wp = jobs.visits_with_patient(spark, medium_dir).where("poli_tujuan IS NOT NULL AND usia BETWEEN 0 AND 120")
    ages = defaultdict(list)
    for r in wp.select("poli_tujuan", "usia").collect():
        ages[r.poli_tujuan].append(r.usia)
    for r in jobs.approx_age_quantiles_clinic(spark, medium_dir).collect():
        xs, n = ages[r.poli_tujuan], len(ages[r.poli_tujuan])
        for q, x in ((0.25, r.u25), (0.5, r.u50), (0.75, r.u75)):
            assert x in xs
            assert sum(1 for y in xs if y < x) <= (q + 0.01) * n and sum(1 for y in xs if y <= x) >= (q - 0.01) * n


def test_salted_join_with_one_key_holding_a_third(spark):
    from klinika.operators.joins import hot_keys, salted_left_join

    # Made-up rows: key 'HOT' holds a third of the left side, NULL keys another share.
    left = spark.range(30000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 500).cast("string")))
        .alias("k"),
    )
    right = spark.createDataFrame(
        [("HOT", "a"), ("HOT", "b"), ("K1", "c"), (None, "n")] + [(f"K{i}", f"v{i}") for i in range(2, 400)], "k string, v string"
    )
    assert "HOT" in hot_keys(left, "k")
    salted = salted_left_join(left, right, "k", salt_buckets=16)
    plain = left.join(right, "k", "left").select("row", "k", "v")
    assert bag(salted.collect()) == bag(plain.collect())
    # Force the shuffle join and keep its partitions to see the hot key spread.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = salted_left_join(left, right, "k", salt_buckets=16)
        per_task = spread.where(F.col("k") == "HOT").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) > 1


def test_two_stage_top_k_matches_sorting(spark):
    from klinika.operators.topk import top_k_per_group

    # Made-up counts: two groups, many candidates, with ties.
    rows = [("a" if i % 5 else "b", f"c{i:03d}", (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    order = [F.col("n").desc(), F.col("c").asc()]
    for buckets in (1, 3, 16):
        got = {(r.g, r.rk): (r.c, r.n) for r in top_k_per_group(df, ["g"], "c", order, 4, "rk", buckets).collect()}
        expected = {}
        for g in ("a", "b"):
            best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
            expected.update({(g, i + 1): (c, n) for i, (_, c, n) in enumerate(best)})
        assert got == expected


def test_version_history_with_one_key_over_many_partitions(spark):
    import datetime as dt

    from klinika.operators.merge import version_history

    # Made-up records: key 'H' has 300 records (a version every third) and spans partitions.
    base = dt.datetime(2024, 1, 1)
    rows = [("H", "n%d" % (i // 3), base + dt.timedelta(minutes=i), "f%05d" % i, 1) for i in range(300)]
    rows += [("A", "x", base, "g", 1), ("Z", None, base, "z", 1), ("Z", None, base + dt.timedelta(days=1), "z2", 1)]
    df = spark.createDataFrame(rows, "id_pasien string, nama string, diterima_pada timestamp_ntz, nama_berkas string, urutan int")
    ordered = sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4]))
    versions = []
    for pid, nama, t, _, _ in ordered:
        if not (versions and versions[-1][0] == pid and versions[-1][1] == nama):
            versions.append((pid, nama, t))
    expected = Counter()
    for i, (pid, nama, t) in enumerate(versions):
        nxt = versions[i + 1][2] if i + 1 < len(versions) and versions[i + 1][0] == pid else None
        expected[(pid, nama, t, nxt, nxt is None)] += 1
    for parts in (1, 5, 13):
        assert bag(version_history(df, "id_pasien", ["nama"], partitions=parts).collect()) == expected
