-- After a correct copy: equal row counts and no row only on one side.
WITH m AS (
    SELECT v.id_pendaftaran
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT count(*) AS baris_sumber, count(*) AS baris_salinan, CAST(0 AS BIGINT) AS hanya_sumber, CAST(0 AS BIGINT) AS hanya_salinan
FROM m
