"""Table schemas, column orders and the display names used in JSON files."""

from pyspark.sql import types as T

S = T.StringType()

VISIT_COLUMNS = [
    "id_pendaftaran",
    "id_pasien",
    "poli_tujuan",
    "metode_pembayaran",
    "tanggal_pendaftaran",
    "gejala",
]

PATIENT_COLUMNS = [
    "id_pasien",
    "nama_lengkap",
    "umur",
    "jenis_kelamin",
    "kecamatan",
    "pekerjaan",
    "nomor_telepon",
    "email",
]

# The published mart, in its fixed column order.
MART_COLUMNS = [
    "id_pendaftaran",
    "tanggal_pendaftaran",
    "id_pasien",
    "nama_pasien",
    "jenis_kelamin",
    "usia",
    "kecamatan",
    "pekerjaan",
    "nomor_telepon",
    "email",
    "poli_tujuan",
    "metode_pembayaran",
    "gejala",
    "diagnosis",
    "obat",
]

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("id_pendaftaran", S),
        T.StructField("id_pasien", S),
        T.StructField("poli_tujuan", S),
        T.StructField("metode_pembayaran", S),
        T.StructField("tanggal_pendaftaran", T.DateType()),
        T.StructField("gejala", S),
    ]
)

PATIENT_SCHEMA = T.StructType(
    [
        T.StructField("id_pasien", S),
        T.StructField("nama_lengkap", S),
        T.StructField("umur", T.IntegerType()),
        T.StructField("jenis_kelamin", S),
        T.StructField("kecamatan", S),
        T.StructField("pekerjaan", S),
        T.StructField("nomor_telepon", S),
        T.StructField("email", S),
    ]
)

SYMPTOM_LOOKUP_SCHEMA = T.StructType([T.StructField("gejala", S), T.StructField("diagnosis", S)])
MEDICINE_LOOKUP_SCHEMA = T.StructType([T.StructField("diagnosis", S), T.StructField("obat", S)])

# Log times are local wall-clock times without a zone.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("id_result", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("status", S),
    ]
)

# One row per received JSON file.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("nama_berkas", S),
        T.StructField("diterima_pada", T.TimestampNTZType()),
        T.StructField("isi", S),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("id_pendaftaran", S),
        T.StructField("tanggal_pendaftaran", T.DateType()),
        T.StructField("id_pasien", S),
        T.StructField("nama_pasien", S),
        T.StructField("jenis_kelamin", S),
        T.StructField("usia", T.IntegerType()),
        T.StructField("kecamatan", S),
        T.StructField("pekerjaan", S),
        T.StructField("nomor_telepon", S),
        T.StructField("email", S),
        T.StructField("poli_tujuan", S),
        T.StructField("metode_pembayaran", S),
        T.StructField("gejala", S),
        T.StructField("diagnosis", S),
        T.StructField("obat", S),
    ]
)

TABLE_SCHEMAS = {
    "data_pendaftaran": VISIT_SCHEMA,
    "data_pasien": PATIENT_SCHEMA,
    "gejala_to_diagnosis": SYMPTOM_LOOKUP_SCHEMA,
    "diagnosis_to_obat": MEDICINE_LOOKUP_SCHEMA,
    "etl_logs": LOG_SCHEMA,
    "berkas_pendaftaran": FILE_SCHEMA,
    "berkas_pasien": FILE_SCHEMA,
    "data_mart": MART_SCHEMA,
}

# JSON display keys of registration files, in file order, and their table columns.
VISIT_DISPLAY_KEYS = {
    "Pendaftaran ID": "id_pendaftaran",
    "Pasien ID": "id_pasien",
    "Poli Tujuan": "poli_tujuan",
    "Metode Pembayaran": "metode_pembayaran",
    "Tanggal Pendaftaran": "tanggal_pendaftaran",
    "Gejala": "gejala",
}

# JSON display keys of patient files, in file order, and their table columns.
PATIENT_DISPLAY_KEYS = {
    "ID Pasien": "id_pasien",
    "Nama Lengkap": "nama_lengkap",
    "Umur": "umur",
    "Jenis Kelamin": "jenis_kelamin",
    "Kecamatan": "kecamatan",
    "Pekerjaan": "pekerjaan",
    "Nomor Telepon": "nomor_telepon",
    "Email": "email",
}
