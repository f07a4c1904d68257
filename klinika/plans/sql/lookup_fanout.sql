-- Lookup keys mapping to more than one row.
SELECT 'gejala_to_diagnosis' AS tabel, gejala AS kunci, count(*) AS baris, count(DISTINCT diagnosis) AS nilai
FROM gejala_to_diagnosis WHERE gejala IS NOT NULL GROUP BY gejala HAVING count(*) > 1
UNION ALL
SELECT 'diagnosis_to_obat', diagnosis, count(*), count(DISTINCT obat)
FROM diagnosis_to_obat WHERE diagnosis IS NOT NULL GROUP BY diagnosis HAVING count(*) > 1
