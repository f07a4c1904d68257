-- Number of registration rows.
SELECT count(*) AS total FROM data_pendaftaran
