-- Weeks in which a diagnosis was far more frequent in a district than in the eight weeks before.
WITH w AS (
    SELECT date_trunc('week', v.tanggal_pendaftaran)::DATE AS minggu, p.kecamatan, g.diagnosis,
           count(DISTINCT v.id_pendaftaran) AS n
    FROM data_pendaftaran v
    JOIN data_pasien p ON v.id_pasien = p.id_pasien
    JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    WHERE v.tanggal_pendaftaran BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
      AND p.kecamatan IS NOT NULL AND g.diagnosis IS NOT NULL
    GROUP BY ALL
), b AS (
    SELECT w.minggu, w.kecamatan, w.diagnosis, w.n, coalesce(sum(o.n), 0)::BIGINT AS s, coalesce(sum(o.n * o.n), 0)::BIGINT AS q
    FROM w LEFT JOIN w o ON o.kecamatan = w.kecamatan AND o.diagnosis = w.diagnosis
         AND o.minggu < w.minggu AND o.minggu >= w.minggu - 56
    GROUP BY ALL
)
SELECT minggu, kecamatan, diagnosis, n AS kunjungan, s / 8.0::DOUBLE AS rata, sqrt((8 * q - s * s)::DOUBLE) / 8 AS simpangan
FROM b
WHERE n >= 5 AND 8 * n > s AND (8 * n - s) * (8 * n - s) > 9 * (8 * q - s * s) AND minggu - 56 >= DATE '2024-01-01'
