-- Distinct registrations per month and diagnosis, from the mart.
WITH mart AS (
    SELECT v.id_pendaftaran, v.tanggal_pendaftaran, v.id_pasien, p.nama_lengkap AS nama_pasien, p.jenis_kelamin,
           p.umur AS usia, p.kecamatan, p.pekerjaan, v.poli_tujuan, v.metode_pembayaran, v.gejala, g.diagnosis, o.obat
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT CAST(date_trunc('month', tanggal_pendaftaran) AS DATE) AS bulan, diagnosis,
       count(DISTINCT id_pendaftaran) AS kunjungan
FROM mart WHERE tanggal_pendaftaran IS NOT NULL AND diagnosis IS NOT NULL
GROUP BY 1, 2
