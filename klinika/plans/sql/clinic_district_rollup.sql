-- Clinic x district counts with clinic subtotals and a grand total.
WITH mart AS (
    SELECT v.id_pendaftaran, v.tanggal_pendaftaran, v.id_pasien, p.nama_lengkap AS nama_pasien, p.jenis_kelamin,
           p.umur AS usia, p.kecamatan, p.pekerjaan, v.poli_tujuan, v.metode_pembayaran, v.gejala, g.diagnosis, o.obat
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT CASE grouping(poli_tujuan, kecamatan) WHEN 0 THEN 'rinci' WHEN 1 THEN 'poli' ELSE 'total' END AS tingkat,
       poli_tujuan, kecamatan, count(DISTINCT id_pendaftaran) AS kunjungan
FROM mart
GROUP BY ROLLUP (poli_tujuan, kecamatan)
