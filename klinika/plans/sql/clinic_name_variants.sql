-- Stored clinic and payment spellings whose normalised forms collide.
WITH v AS (
    SELECT 'poli_tujuan' AS kolom, poli_tujuan AS nilai FROM data_pendaftaran WHERE poli_tujuan IS NOT NULL
    UNION ALL
    SELECT 'metode_pembayaran', metode_pembayaran FROM data_pendaftaran WHERE metode_pembayaran IS NOT NULL
), c AS (
    SELECT kolom, nilai, count(*) AS baris, lower(trim(regexp_replace(nilai, '\s+', ' ', 'g'))) AS bentuk_normal
    FROM v GROUP BY kolom, nilai
)
SELECT kolom, bentuk_normal, nilai, baris FROM c
WHERE (kolom, bentuk_normal) IN (SELECT kolom, bentuk_normal FROM c GROUP BY ALL HAVING count(*) > 1)
