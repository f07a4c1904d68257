-- One row per patient id whose stored rows are all identical.
WITH versions AS (SELECT DISTINCT * FROM data_pasien),
single AS (SELECT id_pasien FROM versions GROUP BY 1 HAVING count(*) = 1)
SELECT versions.* FROM versions JOIN single USING (id_pasien)
