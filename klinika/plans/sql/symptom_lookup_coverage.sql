-- Symptom texts without an exact lookup match, and whether a normalised match exists.
WITH s AS (
    SELECT gejala, count(*) AS kunjungan FROM data_pendaftaran WHERE gejala IS NOT NULL GROUP BY 1
), miss AS (
    SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM gejala_to_diagnosis g WHERE g.gejala = s.gejala)
), nk AS (
    SELECT DISTINCT lower(trim(regexp_replace(gejala, '\s+', ' ', 'g'))) AS k FROM gejala_to_diagnosis WHERE gejala IS NOT NULL
)
SELECT gejala, kunjungan,
       EXISTS (SELECT 1 FROM nk WHERE nk.k = lower(trim(regexp_replace(miss.gejala, '\s+', ' ', 'g')))) AS cocok_normal
FROM miss
