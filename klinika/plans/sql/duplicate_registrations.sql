-- Registration ids stored more than once, with row and distinct-version counts.
WITH versions AS (
    SELECT id_pendaftaran, id_pasien, poli_tujuan, metode_pembayaran, tanggal_pendaftaran, gejala, count(*) AS n
    FROM data_pendaftaran GROUP BY ALL
)
SELECT id_pendaftaran, CAST(sum(n) AS BIGINT) AS baris, count(*) AS versi
FROM versions GROUP BY 1 HAVING sum(n) > 1
