-- Patient ids used by registrations that have no patient row.
SELECT id_pasien, count(*) AS kunjungan, min(tanggal_pendaftaran) AS pertama, max(tanggal_pendaftaran) AS terakhir
FROM data_pendaftaran v
WHERE id_pasien IS NOT NULL AND NOT EXISTS (SELECT 1 FROM data_pasien p WHERE p.id_pasien = v.id_pasien)
GROUP BY 1
