-- Distinct registrations per clinic and patient age band, from the mart.
WITH mart AS (
    SELECT v.id_pendaftaran, v.tanggal_pendaftaran, v.id_pasien, p.nama_lengkap AS nama_pasien, p.jenis_kelamin,
           p.umur AS usia, p.kecamatan, p.pekerjaan, v.poli_tujuan, v.metode_pembayaran, v.gejala, g.diagnosis, o.obat
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT poli_tujuan,
       CASE WHEN usia IS NULL OR usia < 0 OR usia > 120 THEN 'tidak_diketahui'
            WHEN usia < 20 THEN '0-19' WHEN usia < 30 THEN '20-29' WHEN usia < 40 THEN '30-39'
            WHEN usia < 50 THEN '40-49' WHEN usia < 60 THEN '50-59' ELSE '60+' END AS kelompok_usia,
       count(DISTINCT id_pendaftaran) AS kunjungan
FROM mart WHERE poli_tujuan IS NOT NULL
GROUP BY 1, 2
