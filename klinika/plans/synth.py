"""Reproducible synthetic patient and registration tables of any size.

Built from ``spark.range`` and a calendar of days with hashed draws only, so
generation is distributed, needs no driver-side loop, and gives the same
rows for the same seed under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from klinika.functions.draws import draw_choice, draw_digits, draw_hash, draw_int
from klinika.functions.keys import dated_id, email_from_name, sequence_id
from klinika.schemas import PATIENT_COLUMNS, VISIT_COLUMNS

# Invented vocabularies for stand-in data.
FIRST_NAMES = [
    "Adi", "Ayu", "Bagas", "Bayu", "Citra", "Dewi", "Dimas", "Eka", "Fajar", "Gita",
    "Hana", "Indra", "Joko", "Kartika", "Lestari", "Made", "Nanda", "Putri", "Rani", "Rizky",
    "Sari", "Teguh", "Umi", "Wahyu", "Yoga", "Yuni",
]
LAST_NAMES = [
    "Hidayat", "Kusuma", "Lubis", "Nasution", "Pratama", "Purnomo", "Saputra", "Siregar",
    "Susanto", "Wibowo", "Wijaya", "Yulianto",
]
SEXES = ["Laki-laki", "Perempuan"]
# 32 district names.
DISTRICTS = [
    "Sukamaju", "Sukajadi", "Mekarsari", "Mekarjaya", "Cibeureum", "Cipanas", "Ciherang", "Cikarang Kidul",
    "Karangsari", "Karanganyar", "Tanjungsari", "Tanjungjaya", "Sindangsari", "Sindanglaya", "Margamulya",
    "Margahayu", "Pasirjati", "Pasirlaja", "Babakan Raya", "Babakan Wetan", "Cilengkrang", "Ciparay Hilir",
    "Gunungsari", "Gunung Batu", "Jatimulya", "Jatiwangi", "Sukaresmi", "Sukamulya", "Kebonjati", "Kebonwaru",
    "Lembangsari", "Wanasari",
]
# 15 occupations.
OCCUPATIONS = [
    "Petani", "Nelayan", "Guru", "Pedagang", "Karyawan Swasta", "Pegawai Negeri", "Wiraswasta", "Buruh",
    "Sopir", "Perawat", "Mahasiswa", "Pelajar", "Ibu Rumah Tangga", "Pensiunan", "Penjahit",
]
PAYMENTS = ["Jaminan Kesehatan", "Bayar Sendiri", "Asuransi Perusahaan", "Dompet Digital"]
# Clinic -> its symptoms: 8 clinics, 9 or 10 symptoms each, 77 pairs, two
# symptoms listed under two clinics.
CLINIC_SYMPTOMS = {
    "Poli Penyakit Dalam": [
        "Demam tinggi", "Mual", "Sakit kepala", "Lemas", "Nyeri perut", "Sering haus",
        "Berat badan turun", "Keringat dingin", "Pusing berputar", "Batuk berdahak",
    ],
    "Poli Paru": [
        "Batuk berdahak", "Sesak napas", "Batuk kering", "Nyeri dada", "Napas berbunyi",
        "Dahak berdarah", "Cepat lelah", "Demam sore hari", "Sering pilek",
    ],
    "Poli THT": [
        "Telinga sakit", "Hidung tersumbat", "Tenggorokan perih", "Suara hilang", "Telinga berdengung",
        "Mimisan", "Sulit menelan", "Bersin pagi hari", "Pendengaran berkurang", "Sering pilek",
    ],
    "Poli Ortopedi": [
        "Nyeri lutut", "Nyeri pinggang", "Bengkak pergelangan", "Kaku sendi", "Nyeri bahu",
        "Kesemutan tangan", "Tulang retak", "Sulit berjalan", "Nyeri tumit", "Keseleo",
    ],
    "Poli Bedah": [
        "Luka robek", "Benjolan", "Luka bakar", "Nyeri luka operasi", "Bisul",
        "Kuku tumbuh ke dalam", "Luka bernanah", "Memar", "Usus turun", "Wasir",
    ],
    "Poli Gizi": [
        "Berat badan berlebih", "Nafsu makan kurang", "Anak kurus", "Gula darah tinggi", "Kolesterol tinggi",
        "Mudah lapar", "Kurang darah", "Pertumbuhan lambat", "Sembelit",
    ],
    "Poli Jiwa": [
        "Sulit tidur", "Cemas berlebihan", "Sedih berkepanjangan", "Mudah marah", "Halusinasi",
        "Panik", "Sulit fokus", "Mimpi buruk", "Menarik diri", "Gelisah",
    ],
    "Poli Rehabilitasi": [
        "Lemah setelah stroke", "Sulit bicara", "Otot kaku", "Keseimbangan buruk", "Pemulihan patah tulang",
        "Nyeri leher", "Tangan lemah", "Sulit menggenggam", "Nyeri punggung",
    ],
}


def draw_dependent(h: F.Column, parent: F.Column, mapping: dict[str, list[str]]) -> F.Column:
    """Uniform pick from the list that ``mapping`` gives for the ``parent`` value."""
    as_map = F.create_map(*[x for key, items in mapping.items() for x in (F.lit(key), F.array(*[F.lit(i) for i in items]))])
    return draw_choice(h, F.element_at(as_map, parent))


def draw_identity(seed: int, key: F.Column) -> tuple[F.Column, F.Column]:
    """(name, phone): an invented full name and a local mobile number, independent of other columns."""
    first = draw_choice(draw_hash(seed, "first_name", key), FIRST_NAMES)
    last = draw_choice(draw_hash(seed, "last_name", key), LAST_NAMES)
    phone = F.concat(F.lit("08"), draw_int(draw_hash(seed, "operator", key), 11, 99).cast("string"), draw_digits(seed, "phone", key, 8))
    return F.concat_ws(" ", first, last), phone


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column tanggal_pendaftaran)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("tanggal_pendaftaran")
    )


def expand_rows(days: DataFrame, count: str, block_rows: int = 100_000, partitions: int | None = None) -> DataFrame:
    """Turn each row into ``count`` rows numbered ``_slot`` = 1..count.

    Rows are first split into blocks of at most ``block_rows`` slots and the
    blocks spread over tasks, so a very large count never becomes one huge
    array or one task. Rows with a count of 0 or less give no rows.
    """
    spark = days.sparkSession
    blocks = days.where(F.col(count) > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), ((F.col(count) - 1) / block_rows).cast("long")))
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = blocks.repartition(n_parts, *[c for c in days.columns], "_block")
    first_slot = F.col("_block") * block_rows + 1
    last_slot = F.least(F.col(count), (F.col("_block") + 1) * block_rows)
    return blocks.withColumn("_slot", F.explode(F.sequence(first_slot, last_slot))).drop("_block")


def generate_patients(spark: SparkSession, n: int = 1200, seed: int = 42, domain: str = "email.com",
                      partitions: int | None = None) -> DataFrame:
    """``n`` stand-in patients with ids P001..; uniform, independent draws."""
    k = F.col("id")
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    name, phone = draw_identity(seed, k)
    return ids.select(
        sequence_id(k, "P").alias("id_pasien"),
        name.alias("nama_lengkap"),
        draw_int(draw_hash(seed, "umur", k), 20, 65).alias("umur"),
        draw_choice(draw_hash(seed, "jenis_kelamin", k), SEXES).alias("jenis_kelamin"),
        draw_choice(draw_hash(seed, "kecamatan", k), DISTRICTS).alias("kecamatan"),
        draw_choice(draw_hash(seed, "pekerjaan", k), OCCUPATIONS).alias("pekerjaan"),
        phone.alias("nomor_telepon"),
        email_from_name(name, domain).alias("email"),
    ).select(*PATIENT_COLUMNS)


def generate_visits(
    spark: SparkSession,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date = "2024-06-30",
    per_day: tuple[int, int] = (10, 20),
    max_rows: int | None = 1200,
    seed: int = 42,
    block_rows: int = 100_000,
    partitions: int | None = None,
) -> DataFrame:
    """Stand-in registrations: a uniform number per day, numbered k = 1.. in date order.

    Days get their counts and running offsets on a one-row-per-day table
    (the only window, bounded by the calendar); then each day is expanded
    into its rows in blocks (see :func:`expand_rows`).
    """
    lo, hi = per_day
    day = F.col("tanggal_pendaftaran")
    days = date_spine(spark, start, end)
    days = days.withColumn("_n", draw_int(draw_hash(seed, "per_day", day.cast("string")), lo, hi).cast("long"))
    running = Window.orderBy("tanggal_pendaftaran").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("long"))
    if max_rows is not None:
        days = days.where(F.col("_offset") < max_rows)
    rows = expand_rows(days, "_n", block_rows, partitions)
    rows = rows.withColumn("_k", F.col("_offset") + F.col("_slot"))
    if max_rows is not None:
        rows = rows.where(F.col("_k") <= max_rows)
    k = F.col("_k")
    rows = rows.withColumn("poli_tujuan", draw_choice(draw_hash(seed, "poli_tujuan", k), list(CLINIC_SYMPTOMS)))
    return rows.select(
        dated_id(day, k, "REG").alias("id_pendaftaran"),
        sequence_id(k, "P").alias("id_pasien"),
        "poli_tujuan",
        draw_choice(draw_hash(seed, "metode_pembayaran", k), PAYMENTS).alias("metode_pembayaran"),
        day.alias("tanggal_pendaftaran"),
        draw_dependent(draw_hash(seed, "gejala", k), F.col("poli_tujuan"), CLINIC_SYMPTOMS).alias("gejala"),
    ).select(*VISIT_COLUMNS)
