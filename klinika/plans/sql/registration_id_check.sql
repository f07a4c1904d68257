-- Registrations with a malformed id or an id date that differs from the visit date.
WITH v AS (
    SELECT id_pendaftaran, tanggal_pendaftaran,
           CASE WHEN regexp_full_match(id_pendaftaran, 'REG[0-9]{8}[0-9]{3,}')
                THEN try_strptime(substr(id_pendaftaran, 4, 8), '%Y%m%d')::DATE END AS parsed
    FROM data_pendaftaran
), c AS (
    SELECT id_pendaftaran, tanggal_pendaftaran,
           CASE WHEN parsed IS NOT NULL AND strftime(parsed, '%Y%m%d') = substr(id_pendaftaran, 4, 8) THEN parsed END AS tanggal_id
    FROM v
)
SELECT id_pendaftaran, tanggal_pendaftaran, tanggal_id,
       CASE WHEN tanggal_id IS NULL THEN 'format'
            WHEN tanggal_pendaftaran IS NULL THEN 'tanggal_kosong'
            WHEN tanggal_pendaftaran <> tanggal_id THEN 'tanggal_beda' END AS masalah
FROM c
WHERE tanggal_id IS NULL OR tanggal_pendaftaran IS NULL OR tanggal_pendaftaran <> tanggal_id
