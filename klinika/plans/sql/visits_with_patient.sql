-- Registrations left-joined to the masked patient dimension.
WITH p AS (
    SELECT id_pasien, nama_lengkap AS nama_pasien, umur AS usia, jenis_kelamin, kecamatan, pekerjaan,
           '+62**********' || "right"(nomor_telepon, 2) AS nomor_telepon,
           "left"(email, 3) || '*********@' || string_split(email, '@')[2] AS email
    FROM data_pasien
)
SELECT v.id_pendaftaran, v.id_pasien, v.poli_tujuan, v.metode_pembayaran, v.tanggal_pendaftaran, v.gejala,
       p.nama_pasien, p.usia, p.jenis_kelamin, p.kecamatan, p.pekerjaan, p.nomor_telepon, p.email
FROM data_pendaftaran v LEFT JOIN p ON v.id_pasien = p.id_pasien
