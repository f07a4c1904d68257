-- Patient rows failing a check, with the sorted codes of the checks they fail.
WITH r AS (
    SELECT *, list_sort(list_filter([
               CASE WHEN nama_lengkap IS NULL OR regexp_full_match(nama_lengkap, '\s*') THEN 'nama_kosong' END,
               CASE WHEN umur IS NULL THEN 'umur_kosong' END,
               CASE WHEN umur < 0 OR umur > 120 THEN 'umur_mustahil' END,
               CASE WHEN jenis_kelamin IS NULL OR jenis_kelamin NOT IN ('Laki-laki', 'Perempuan') THEN 'jenis_kelamin_tidak_valid' END,
               CASE WHEN nomor_telepon IS NULL OR regexp_full_match(nomor_telepon, '\s*') THEN 'telepon_kosong' END,
               CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+', 's') THEN 'email_tidak_valid' END
           ], lambda x: x IS NOT NULL)) AS alasan
    FROM data_pasien
)
SELECT * FROM r WHERE len(alasan) > 0
