-- Phone and email values counted per format class.
WITH c AS (
    SELECT nomor_telepon AS phone, regexp_replace(nomor_telepon, '[ \-()]', '', 'g') AS cleaned, email FROM data_pasien
), classes AS (
    SELECT 'nomor_telepon' AS kolom,
           CASE WHEN phone IS NULL OR cleaned = '' THEN 'kosong'
                WHEN regexp_full_match(cleaned, '0[0-9]{9,12}') THEN 'lokal'
                WHEN regexp_full_match(cleaned, '\+62[0-9]{9,12}') THEN 'internasional_62'
                ELSE 'lain' END AS kategori
    FROM c
    UNION ALL
    SELECT 'email',
           CASE WHEN email IS NULL OR email = '' THEN 'kosong'
                WHEN regexp_full_match(email, '[^@\s]+@[^@\s]*\.[^@\s]*') THEN 'valid'
                ELSE 'tidak_valid' END
    FROM c
)
SELECT kolom, kategori, count(*) AS baris FROM classes GROUP BY 1, 2
