-- Registrations left-joined to the symptom lookup by exact text.
SELECT v.*, g.diagnosis
FROM data_pendaftaran v LEFT JOIN gejala_to_diagnosis g ON v.gejala = g.gejala
