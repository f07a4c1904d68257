-- Email mask: first three characters, nine '*', '@', text between the first and second '@'.
SELECT id_pasien, "left"(email, 3) || '*********@' || string_split(email, '@')[2] AS email_masked
FROM data_pasien
