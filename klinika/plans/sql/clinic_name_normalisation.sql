-- Registrations with clinic and payment spellings replaced by the latest reviewed canonical name.
WITH m AS (
    SELECT kolom, ejaan, baku FROM peta_ejaan WHERE ditinjau_pada IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kolom, ejaan ORDER BY ditinjau_pada DESC, baku ASC NULLS LAST) = 1
)
SELECT v.id_pendaftaran, v.id_pasien,
       CASE WHEN a.ejaan IS NULL THEN v.poli_tujuan ELSE a.baku END AS poli_tujuan,
       CASE WHEN b.ejaan IS NULL THEN v.metode_pembayaran ELSE b.baku END AS metode_pembayaran,
       v.tanggal_pendaftaran, v.gejala
FROM data_pendaftaran v
LEFT JOIN m a ON a.kolom = 'poli_tujuan' AND a.ejaan = v.poli_tujuan
LEFT JOIN m b ON b.kolom = 'metode_pembayaran' AND b.ejaan = v.metode_pembayaran
