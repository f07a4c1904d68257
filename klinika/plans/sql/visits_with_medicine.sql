-- Registrations with diagnosis, then medicine by that diagnosis.
SELECT v.*, g.diagnosis, o.obat
FROM data_pendaftaran v
LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
LEFT JOIN diagnosis_to_obat o ON g.diagnosis = o.diagnosis
