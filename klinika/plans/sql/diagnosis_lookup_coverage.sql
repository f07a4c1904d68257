-- Diagnoses of the symptom lookup with no medicine row, and the visit rows reaching each.
WITH d AS (
    SELECT DISTINCT diagnosis FROM gejala_to_diagnosis
    WHERE diagnosis IS NOT NULL AND diagnosis NOT IN (SELECT diagnosis FROM diagnosis_to_obat WHERE diagnosis IS NOT NULL)
), r AS (
    SELECT g.diagnosis, count(*) AS k
    FROM data_pendaftaran v JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    GROUP BY 1
)
SELECT d.diagnosis, coalesce(r.k, 0) AS kunjungan FROM d LEFT JOIN r USING (diagnosis)
