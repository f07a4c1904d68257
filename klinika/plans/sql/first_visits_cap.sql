-- The first 1200 registrations in visit order.
WITH n AS (
    SELECT *, row_number() OVER (ORDER BY tanggal_pendaftaran, id_pendaftaran COLLATE "C", id_pasien COLLATE "C" NULLS FIRST,
           poli_tujuan COLLATE "C" NULLS FIRST, metode_pembayaran COLLATE "C" NULLS FIRST, gejala COLLATE "C" NULLS FIRST) AS urutan
    FROM data_pendaftaran WHERE tanggal_pendaftaran IS NOT NULL
)
SELECT * FROM n WHERE urutan <= 1200
