-- The first 20 mart rows in ascending order of all columns, NULLs first.
WITH mart AS (
    WITH p AS (
        SELECT id_pasien,
               nama_lengkap AS nama_pasien,
               umur AS usia,
               jenis_kelamin,
               kecamatan,
               pekerjaan,
               '+62**********' || "right"(nomor_telepon, 2) AS nomor_telepon,
               "left"(email, 3) || '*********@' || string_split(email, '@')[2] AS email
        FROM data_pasien
    )
    SELECT v.id_pendaftaran, v.tanggal_pendaftaran, v.id_pasien,
           p.nama_pasien, p.jenis_kelamin, p.usia, p.kecamatan, p.pekerjaan, p.nomor_telepon, p.email,
           v.poli_tujuan, v.metode_pembayaran, v.gejala, g.diagnosis, o.obat
    FROM data_pendaftaran v
    LEFT JOIN p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT * FROM mart
ORDER BY id_pendaftaran COLLATE "C" NULLS FIRST,
         tanggal_pendaftaran NULLS FIRST,
         id_pasien COLLATE "C" NULLS FIRST,
         nama_pasien COLLATE "C" NULLS FIRST,
         jenis_kelamin COLLATE "C" NULLS FIRST,
         usia NULLS FIRST,
         kecamatan COLLATE "C" NULLS FIRST,
         pekerjaan COLLATE "C" NULLS FIRST,
         nomor_telepon COLLATE "C" NULLS FIRST,
         email COLLATE "C" NULLS FIRST,
         poli_tujuan COLLATE "C" NULLS FIRST,
         metode_pembayaran COLLATE "C" NULLS FIRST,
         gejala COLLATE "C" NULLS FIRST,
         diagnosis COLLATE "C" NULLS FIRST,
         obat COLLATE "C" NULLS FIRST
LIMIT 20
