"""Operational reports over registrations and the mart.

Counts of registrations are distinct ``id_pendaftaran`` values, so repeated
rows and join fan-out count once. Text values are grouped exactly as stored.
All distinct counts are planned by Spark as two-phase aggregations, which
pre-aggregate on the map side and stay balanced when one group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klinika.functions.keys import is_blank, local_part_rule, normalise_text
from klinika.operators.joins import broadcast_if_small, salted_left_join

ID = "id_pendaftaran"

# Payment methods reported as their own column, with their column names.
PAYMENT_COLUMNS = {
    "Jaminan Kesehatan": "jaminan_kesehatan",
    "Bayar Sendiri": "bayar_sendiri",
    "Asuransi Perusahaan": "asuransi_perusahaan",
    "Dompet Digital": "dompet_digital",
}
OTHER_PAYMENT = "lainnya"


def _visits_count(df: DataFrame, *keys: str, name: str = "kunjungan") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(ID).cast("long").alias(name))


def month_of(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def visits_per_clinic_day(visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("tanggal_pendaftaran").isNotNull() & F.col("poli_tujuan").isNotNull())
    return _visits_count(v, "tanggal_pendaftaran", "poli_tujuan")


def visits_per_district_month(mart: DataFrame) -> DataFrame:
    m = mart.where(F.col("tanggal_pendaftaran").isNotNull()).withColumn("bulan", month_of("tanggal_pendaftaran"))
    return _visits_count(m, "bulan", "kecamatan")


def payment_mix_by_clinic(visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("poli_tujuan").isNotNull())
    per_method = _visits_count(v, "poli_tujuan", "metode_pembayaran")
    per_clinic = _visits_count(v, "poli_tujuan", name="_total")
    return per_method.join(per_clinic, "poli_tujuan").select(
        "poli_tujuan",
        "metode_pembayaran",
        "kunjungan",
        (F.col("kunjungan") / F.col("_total")).cast("double").alias("pangsa"),
    )


def top_symptoms_per_clinic(visits: DataFrame, k: int = 5) -> DataFrame:
    """Each clinic's ``k`` most frequent symptoms, ties by symptom text.

    Symptom texts include free text, so their number grows with the data
    while clinics are few; the ranking is done in two stages (see
    :mod:`klinika.operators.topk`) instead of one window per clinic.
    """
    from klinika.operators.topk import top_k_per_group

    v = visits.where(F.col("poli_tujuan").isNotNull() & F.col("gejala").isNotNull())
    counts = _visits_count(v, "poli_tujuan", "gejala")
    order = [F.col("kunjungan").desc(), F.col("gejala").asc()]
    ranked = top_k_per_group(counts, ["poli_tujuan"], "gejala", order, k, "peringkat")
    return ranked.select("poli_tujuan", "peringkat", "gejala", "kunjungan")


def diagnosis_frequency_month(mart: DataFrame) -> DataFrame:
    m = mart.where(F.col("tanggal_pendaftaran").isNotNull() & F.col("diagnosis").isNotNull())
    return _visits_count(m.withColumn("bulan", month_of("tanggal_pendaftaran")), "bulan", "diagnosis")


def medicine_demand_week(mart: DataFrame) -> DataFrame:
    """Registrations prescribed each medicine per week starting Monday."""
    m = mart.where(F.col("tanggal_pendaftaran").isNotNull() & F.col("obat").isNotNull())
    m = m.withColumn("minggu", F.trunc("tanggal_pendaftaran", "week"))
    return _visits_count(m, "minggu", "obat", name="resep")


def patient_visit_summary(visits: DataFrame) -> DataFrame:
    # Files hold many rows in few bytes. Spread first, a task's distinct pairs stay few.
    v = visits.where(F.col("id_pasien").isNotNull()).select("id_pasien", ID, "tanggal_pendaftaran", "poli_tujuan")
    return v.repartition("id_pasien", ID).groupBy("id_pasien").agg(
        F.count_distinct(ID).cast("long").alias("kunjungan"),
        F.min("tanggal_pendaftaran").alias("pertama"),
        F.max("tanggal_pendaftaran").alias("terakhir"),
        F.count_distinct("poli_tujuan").cast("long").alias("poli"),
    )


def revisit_intervals(visits: DataFrame) -> DataFrame:
    """Days since the same patient's previous visit day.

    Rows are first reduced to distinct (patient, day) pairs, so even the
    walk-in account has at most one row per calendar day in its window.
    """
    pairs = (
        visits.where(F.col("id_pasien").isNotNull() & F.col("tanggal_pendaftaran").isNotNull())
        .select("id_pasien", "tanggal_pendaftaran")
        .distinct()
    )
    w = Window.partitionBy("id_pasien").orderBy("tanggal_pendaftaran")
    prev = F.lag("tanggal_pendaftaran").over(w)
    return pairs.select(
        "id_pasien", "tanggal_pendaftaran", F.datediff("tanggal_pendaftaran", prev).cast("int").alias("hari_sejak")
    )


def running_visits_by_clinic(visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("poli_tujuan").isNotNull() & F.col("tanggal_pendaftaran").isNotNull())
    daily = _visits_count(v, "poli_tujuan", "tanggal_pendaftaran")
    w = Window.partitionBy("poli_tujuan").orderBy("tanggal_pendaftaran").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "poli_tujuan", "tanggal_pendaftaran", "kunjungan", F.sum("kunjungan").over(w).cast("long").alias("kumulatif")
    )


def age_band(usia: F.Column) -> F.Column:
    return (
        F.when(usia.isNull() | (usia < 0) | (usia > 120), F.lit("tidak_diketahui"))
        .when(usia < 20, F.lit("0-19"))
        .when(usia < 30, F.lit("20-29"))
        .when(usia < 40, F.lit("30-39"))
        .when(usia < 50, F.lit("40-49"))
        .when(usia < 60, F.lit("50-59"))
        .otherwise(F.lit("60+"))
    )


def age_band_by_clinic(mart: DataFrame) -> DataFrame:
    m = mart.where(F.col("poli_tujuan").isNotNull()).withColumn("kelompok_usia", age_band(F.col("usia")))
    return _visits_count(m, "poli_tujuan", "kelompok_usia")


def clinic_payment_pivot(visits: DataFrame) -> DataFrame:
    """One row per clinic, one column per known payment method, plus 'lainnya'.

    Distinct (clinic, method column, id) triples are formed first, so the
    pivot is a plain count with known column values (no extra pass to
    discover them).
    """
    method = F.col("metode_pembayaran")
    category = F.lit(OTHER_PAYMENT)
    for value, name in reversed(list(PAYMENT_COLUMNS.items())):
        category = F.when(method == value, F.lit(name)).otherwise(category)
    triples = (
        visits.where(F.col("poli_tujuan").isNotNull())
        .select("poli_tujuan", category.alias("_cat"), ID)
        .distinct()
    )
    names = list(PAYMENT_COLUMNS.values()) + [OTHER_PAYMENT]
    pivoted = triples.groupBy("poli_tujuan").pivot("_cat", names).agg(F.count(F.lit(1)))
    return pivoted.select("poli_tujuan", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def clinic_district_rollup(mart: DataFrame) -> DataFrame:
    """Clinic x district counts, clinic subtotals and a grand total.

    ``grouping_id`` tells a subtotal apart from a group whose value is NULL.
    """
    # Spread by registration first, so that no task holds the distinct groups of many rows.
    rows = mart.select("poli_tujuan", "kecamatan", ID).repartition(ID)
    r = rows.rollup("poli_tujuan", "kecamatan").agg(
        F.count_distinct(ID).cast("long").alias("kunjungan"), F.grouping_id().alias("_g")
    )
    tingkat = F.when(F.col("_g") == 0, F.lit("rinci")).when(F.col("_g") == 1, F.lit("poli")).otherwise(F.lit("total"))
    return r.select(tingkat.alias("tingkat"), "poli_tujuan", "kecamatan", "kunjungan")


def busiest_days(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visit days with the most registrations, ties by earlier date.

    The ranking window runs over one row per calendar day.
    """
    daily = _visits_count(visits.where(F.col("tanggal_pendaftaran").isNotNull()), "tanggal_pendaftaran")
    w = Window.orderBy(F.col("kunjungan").desc(), F.col("tanggal_pendaftaran").asc())
    return (
        daily.withColumn("peringkat", F.row_number().over(w).cast("int"))
        .where(F.col("peringkat") <= k)
        .select("peringkat", "tanggal_pendaftaran", "kunjungan")
    )


def new_vs_returning_month(visits: DataFrame) -> DataFrame:
    """Per month: patients in their first month and patients returning."""
    pairs = (
        visits.where(F.col("id_pasien").isNotNull() & F.col("tanggal_pendaftaran").isNotNull())
        .select("id_pasien", month_of("tanggal_pendaftaran").alias("bulan"))
        .distinct()
    )
    first = F.min("bulan").over(Window.partitionBy("id_pasien"))
    flagged = pairs.withColumn("_first", first)
    return flagged.groupBy("bulan").agg(
        F.count(F.when(F.col("bulan") == F.col("_first"), 1)).cast("long").alias("pasien_baru"),
        F.count(F.when(F.col("bulan") > F.col("_first"), 1)).cast("long").alias("pasien_lama"),
    )


def approx_distinct_patients_clinic_month(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per clinic and month."""
    v = visits.where(
        F.col("poli_tujuan").isNotNull() & F.col("tanggal_pendaftaran").isNotNull() & F.col("id_pasien").isNotNull()
    )
    return (
        v.withColumn("bulan", month_of("tanggal_pendaftaran"))
        .groupBy("poli_tujuan", "bulan")
        .agg(F.approx_count_distinct("id_pasien", rsd).cast("double").alias("pasien_perkiraan"))
    )


def approx_age_quantiles_clinic(visits_with_patient: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and median of patient age per clinic (Greenwald-Khanna sketch)."""
    v = visits_with_patient.where(
        F.col("poli_tujuan").isNotNull() & F.col("usia").isNotNull() & F.col("usia").between(0, 120)
    )
    q = v.groupBy("poli_tujuan").agg(F.percentile_approx("usia", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("poli_tujuan", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["u25", "u50", "u75"])])


def stratified_sample(visits: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Rows of ids drawn with probability ``fraction`` within each clinic.

    The draw is a hash of (seed, clinic, id), so it does not depend on
    partitioning, every row of a drawn id comes along, and no shuffle runs.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("poli_tujuan"), F.col(ID)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return visits.where(F.col("poli_tujuan").isNotNull() & (u < F.lit(fraction)))


# --- data-quality reports -------------------------------------------------------------

REG_ID = r"^REG([0-9]{8})[0-9]{3,}\z"


def registration_id_check(visits: DataFrame) -> DataFrame:
    """Registrations with a malformed id or an id date that differs from the visit date."""
    digits = F.regexp_extract(F.col(ID), REG_ID, 1)
    parsed = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    well = (digits != "") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == digits)
    tanggal_id = F.when(well, parsed)
    masalah = (
        F.when(~well, F.lit("format"))
        .when(F.col("tanggal_pendaftaran").isNull(), F.lit("tanggal_kosong"))
        .when(F.col("tanggal_pendaftaran") != parsed, F.lit("tanggal_beda"))
    )
    return (
        visits.select(ID, "tanggal_pendaftaran", tanggal_id.alias("tanggal_id"), masalah.alias("masalah"))
        .where(F.col("masalah").isNotNull())
    )


def orphan_visits(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient ids used by registrations with no patient row.

    Registrations are aggregated per patient id before the anti join, so the
    walk-in account is one row by then.
    """
    per_patient = (
        visits.where(F.col("id_pasien").isNotNull())
        .groupBy("id_pasien")
        .agg(
            F.count(F.lit(1)).cast("long").alias("kunjungan"),
            F.min("tanggal_pendaftaran").alias("pertama"),
            F.max("tanggal_pendaftaran").alias("terakhir"),
        )
    )
    known = patients.select("id_pasien").where(F.col("id_pasien").isNotNull()).distinct()
    return per_patient.join(known, "id_pasien", "left_anti")


def symptom_lookup_coverage(visits: DataFrame, symptom_lookup: DataFrame) -> DataFrame:
    """Symptom texts with no exact lookup match, and whether a normalised match exists."""
    per_symptom = (
        visits.where(F.col("gejala").isNotNull()).groupBy("gejala").agg(F.count(F.lit(1)).cast("long").alias("kunjungan"))
    )
    keys = symptom_lookup.select("gejala").where(F.col("gejala").isNotNull()).distinct()
    small, _ = broadcast_if_small(keys, 1_000_000)
    missing = per_symptom.join(small, "gejala", "left_anti")
    norm_keys = keys.select(normalise_text(F.col("gejala")).alias("_norm")).distinct().withColumn("_hit", F.lit(True))
    norm_small, _ = broadcast_if_small(norm_keys, 1_000_000)
    return (
        missing.withColumn("_norm", normalise_text(F.col("gejala")))
        .join(norm_small, "_norm", "left")
        .select("gejala", "kunjungan", F.coalesce(F.col("_hit"), F.lit(False)).alias("cocok_normal"))
    )


def diagnosis_lookup_coverage(visits: DataFrame, symptom_lookup: DataFrame, medicine_lookup: DataFrame) -> DataFrame:
    """Diagnoses of the symptom lookup with no medicine row, and visit rows reaching each."""
    diag = symptom_lookup.select("diagnosis").where(F.col("diagnosis").isNotNull()).distinct()
    with_med = medicine_lookup.select("diagnosis").where(F.col("diagnosis").isNotNull()).distinct()
    no_med = diag.join(with_med, "diagnosis", "left_anti")
    per_symptom = visits.where(F.col("gejala").isNotNull()).groupBy("gejala").agg(F.count(F.lit(1)).alias("_n"))
    reached = (
        per_symptom.join(symptom_lookup.select("gejala", "diagnosis"), "gejala")
        .groupBy("diagnosis")
        .agg(F.sum("_n").alias("_k"))
    )
    return no_med.join(reached, "diagnosis", "left").select(
        "diagnosis", F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("kunjungan")
    )


def lookup_fanout(symptom_lookup: DataFrame, medicine_lookup: DataFrame) -> DataFrame:
    """Lookup keys mapping to more than one row."""

    def fan(df: DataFrame, table: str, key: str, target: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).cast("long").alias("baris"), F.count_distinct(target).cast("long").alias("nilai"))
            .where(F.col("baris") > 1)
            .select(F.lit(table).alias("tabel"), F.col(key).alias("kunci"), "baris", "nilai")
        )

    return fan(symptom_lookup, "gejala_to_diagnosis", "gejala", "diagnosis").unionByName(
        fan(medicine_lookup, "diagnosis_to_obat", "diagnosis", "obat")
    )


WS = r"\s\x1c-\x1f"


def phone_class(phone: F.Column) -> F.Column:
    cleaned = F.regexp_replace(phone, r"[ \-()]", "")
    return (
        F.when(phone.isNull() | (cleaned == ""), F.lit("kosong"))
        .when(F.regexp_like(cleaned, F.lit(r"^0[0-9]{9,12}\z")), F.lit("lokal"))
        .when(F.regexp_like(cleaned, F.lit(r"^\+62[0-9]{9,12}\z")), F.lit("internasional_62"))
        .otherwise(F.lit("lain"))
    )


def email_class(email: F.Column) -> F.Column:
    valid = F.regexp_like(email, F.lit(rf"(?U)^[^@{WS}]+@[^@{WS}]*\.[^@{WS}]*\z"))
    return (
        F.when(email.isNull() | (email == ""), F.lit("kosong"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("tidak_valid"))
    )


def contact_format_report(patients: DataFrame) -> DataFrame:
    """Counts of phone and email values per format class."""
    classes = patients.select(
        F.explode(
            F.array(
                F.struct(F.lit("nomor_telepon").alias("kolom"), phone_class(F.col("nomor_telepon")).alias("kategori")),
                F.struct(F.lit("email").alias("kolom"), email_class(F.col("email")).alias("kategori")),
            )
        ).alias("c")
    ).select("c.kolom", "c.kategori")
    return classes.groupBy("kolom", "kategori").agg(F.count(F.lit(1)).cast("long").alias("baris"))


def email_name_mismatch(patients: DataFrame) -> DataFrame:
    """Patients whose email local part is not their name under the registration rule."""
    p = patients.where(
        F.col("nama_lengkap").isNotNull() & F.col("email").isNotNull() & F.col("email").contains("@")
    ).withColumn("turunan", local_part_rule(F.col("nama_lengkap")))
    return p.where(F.substring_index("email", "@", 1) != F.col("turunan")).select(
        "id_pasien", "nama_lengkap", "email", "turunan"
    )


# --- row validation -------------------------------------------------------------------


def _reasons(*pairs: tuple[F.Column, str]) -> F.Column:
    """Sorted distinct codes of the failing checks."""
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


def validate_visits(
    visits: DataFrame, patients: DataFrame, first_date: str = "2024-01-01", last_date: str = "2024-06-30"
) -> DataFrame:
    """Every registration row with ``alasan``: the codes of the checks it fails.

    Known patient ids are attached with a salted join, so the walk-in
    account's many rows do not land in one task.
    """
    known = patients.select("id_pasien").where(F.col("id_pasien").isNotNull()).distinct().withColumn("_known", F.lit(True))
    v = salted_left_join(visits, known, "id_pasien")
    d = F.col("tanggal_pendaftaran")
    reasons = _reasons(
        (F.col("id_pasien").isNull(), "pasien_kosong"),
        (F.col("id_pasien").isNotNull() & F.col("_known").isNull(), "pasien_tidak_dikenal"),
        (d.isNull(), "tanggal_kosong"),
        (d.isNotNull() & ((d < F.lit(first_date).cast("date")) | (d > F.lit(last_date).cast("date"))), "tanggal_di_luar"),
        (d.isNotNull() & (F.date_format(d, "yyyyMMdd") != F.substring(F.col(ID), 4, 8)), "tanggal_beda_id"),
        (is_blank(F.col("poli_tujuan")), "poli_kosong"),
        (is_blank(F.col("metode_pembayaran")), "pembayaran_kosong"),
        (is_blank(F.col("gejala")), "gejala_kosong"),
    )
    return v.select(*visits.columns, reasons.alias("alasan"))


def validate_patients(patients: DataFrame) -> DataFrame:
    """Every patient row with ``alasan``: the codes of the checks it fails."""
    umur = F.col("umur")
    email_ok = F.regexp_like(F.col("email"), F.lit(r"(?s)^[^@]+@[^@]+$"))
    reasons = _reasons(
        (is_blank(F.col("nama_lengkap")), "nama_kosong"),
        (umur.isNull(), "umur_kosong"),
        (umur.isNotNull() & ((umur < 0) | (umur > 120)), "umur_mustahil"),
        (~F.coalesce(F.col("jenis_kelamin").isin("Laki-laki", "Perempuan"), F.lit(False)), "jenis_kelamin_tidak_valid"),
        (is_blank(F.col("nomor_telepon")), "telepon_kosong"),
        (F.col("email").isNull() | ~email_ok, "email_tidak_valid"),
    )
    return patients.select(*patients.columns, reasons.alias("alasan"))


def split_by_reasons(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows failing nothing, and failing rows with reasons."""
    clean = validated.where(F.size("alasan") == 0).drop("alasan")
    quarantine = validated.where(F.size("alasan") > 0)
    return clean, quarantine


# --- identity ---------------------------------------------------------------------------


def phone_key(phone: F.Column) -> F.Column:
    """Digits only, a leading '62' turned into '0'; kept when 10 to 13 digits long."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    local = F.when(digits.startswith("62"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(F.length(local).between(10, 13), local)


def email_key(email: F.Column) -> F.Column:
    """Trimmed, lower-cased address; kept with exactly one '@' and text on both sides."""
    e = F.lower(F.regexp_replace(email, rf"(?U)^[{WS}]+|[{WS}]+$", ""))
    return F.when(F.regexp_like(e, F.lit(r"(?s)^[^@]+@[^@]+$")), e)


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Group patient ids that share a phone or email key; kelompok is the smallest id of the group."""
    from klinika.operators.clusters import connected_components

    keyed = patients.select(
        "id_pasien",
        F.explode(
            F.array(
                F.concat(F.lit("telepon:"), phone_key(F.col("nomor_telepon"))),
                F.concat(F.lit("email:"), email_key(F.col("email"))),
            )
        ).alias("key"),
    )
    nodes = patients.select(F.col("id_pasien").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(nodes, keyed.select(F.col("id_pasien").alias("node"), "key"))
    return labels.select(F.col("node").alias("id_pasien"), F.col("label").alias("kelompok"))


def clinic_name_variants(visits: DataFrame) -> DataFrame:
    """Spellings of clinic and payment values that normalise to the same text.

    One row per stored value whose normalised form (trimmed, white space
    collapsed, lower-cased) has more than one stored spelling: kolom,
    bentuk_normal, nilai and baris (rows). A mapping table for cleaning can
    be reviewed from this list.
    """
    values = visits.select(
        F.explode(
            F.array(
                F.struct(F.lit("poli_tujuan").alias("kolom"), F.col("poli_tujuan").alias("nilai")),
                F.struct(F.lit("metode_pembayaran").alias("kolom"), F.col("metode_pembayaran").alias("nilai")),
            )
        ).alias("v")
    ).select("v.kolom", "v.nilai").where(F.col("nilai").isNotNull())
    counts = values.groupBy("kolom", "nilai").agg(F.count(F.lit(1)).cast("long").alias("baris"))
    counts = counts.withColumn("bentuk_normal", normalise_text(F.col("nilai")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("kolom", "bentuk_normal"))
    return counts.withColumn("_n", spellings).where(F.col("_n") > 1).select("kolom", "bentuk_normal", "nilai", "baris")
