-- Patient ids stored more than once, with row and distinct-version counts.
WITH versions AS (
    SELECT id_pasien, nama_lengkap, umur, jenis_kelamin, kecamatan, pekerjaan, nomor_telepon, email, count(*) AS n
    FROM data_pasien GROUP BY ALL
)
SELECT id_pasien, CAST(sum(n) AS BIGINT) AS baris, count(*) AS versi
FROM versions GROUP BY 1 HAVING sum(n) > 1
