-- Per patient id: distinct registrations, first and last visit, distinct clinics.
SELECT id_pasien, count(DISTINCT id_pendaftaran) AS kunjungan,
       min(tanggal_pendaftaran) AS pertama, max(tanggal_pendaftaran) AS terakhir,
       count(DISTINCT poli_tujuan) AS poli
FROM data_pendaftaran WHERE id_pasien IS NOT NULL
GROUP BY 1
