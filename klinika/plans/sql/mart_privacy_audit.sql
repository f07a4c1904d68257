-- Mart rows whose contacts are not in masked form.
WITH m AS (
    SELECT v.id_pendaftaran,
           '+62**********' || "right"(p.nomor_telepon, 2) AS nomor_telepon,
           "left"(p.email, 3) || '*********@' || string_split(p.email, '@')[2] AS email
    FROM data_pendaftaran v
    LEFT JOIN data_pasien p ON v.id_pasien = p.id_pasien
    LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
    LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
)
SELECT id_pendaftaran, nomor_telepon, email FROM m
WHERE (nomor_telepon IS NOT NULL AND NOT regexp_full_match(nomor_telepon, '\+62\*{10}(.|\n){0,2}'))
   OR (email IS NOT NULL AND NOT regexp_full_match(email, '(.|\n){0,3}\*{9}@(.|\n)*'))
