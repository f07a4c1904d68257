-- Patients whose email local part differs from their name under the registration rule.
WITH p AS (
    SELECT id_pasien, nama_lengkap, email, replace(lower(nama_lengkap), ' ', '.') AS turunan
    FROM data_pasien
    WHERE nama_lengkap IS NOT NULL AND email IS NOT NULL AND contains(email, '@')
)
SELECT * FROM p WHERE split_part(email, '@', 1) <> turunan
