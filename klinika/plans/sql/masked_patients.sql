-- The mart's patient dimension: seven attributes, contacts masked.
SELECT id_pasien,
       nama_lengkap AS nama_pasien,
       umur AS usia,
       jenis_kelamin,
       kecamatan,
       pekerjaan,
       '+62**********' || "right"(nomor_telepon, 2) AS nomor_telepon,
       "left"(email, 3) || '*********@' || string_split(email, '@')[2] AS email
FROM data_pasien
