-- One row per registration id whose stored rows are all identical.
WITH versions AS (SELECT DISTINCT * FROM data_pendaftaran),
single AS (SELECT id_pendaftaran FROM versions GROUP BY 1 HAVING count(*) = 1)
SELECT versions.* FROM versions JOIN single USING (id_pendaftaran)
