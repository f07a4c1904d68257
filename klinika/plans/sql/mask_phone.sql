-- Phone mask: '+62', ten '*', last two characters.
SELECT id_pasien, '+62**********' || "right"(nomor_telepon, 2) AS nomor_telepon_masked
FROM data_pasien
