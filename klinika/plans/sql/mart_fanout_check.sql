-- Registrations with more mart rows than source rows.
WITH src AS (SELECT id_pendaftaran, count(*) AS baris_kunjungan FROM data_pendaftaran GROUP BY 1),
m AS (
    SELECT v.id_pendaftaran, count(*) AS baris_mart
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
    GROUP BY 1
)
SELECT src.id_pendaftaran, baris_kunjungan, baris_mart
FROM src JOIN m USING (id_pendaftaran) WHERE baris_mart > baris_kunjungan
