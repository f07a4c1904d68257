-- Registration rows failing a check, with the sorted codes of the checks they fail.
WITH known AS (SELECT DISTINCT id_pasien FROM data_pasien WHERE id_pasien IS NOT NULL),
v AS (
    SELECT d.*, k.id_pasien IS NOT NULL AS is_known
    FROM data_pendaftaran d LEFT JOIN known k ON d.id_pasien = k.id_pasien
), r AS (
    SELECT id_pendaftaran, id_pasien, poli_tujuan, metode_pembayaran, tanggal_pendaftaran, gejala,
           list_sort(list_filter([
               CASE WHEN id_pasien IS NULL THEN 'pasien_kosong' END,
               CASE WHEN id_pasien IS NOT NULL AND NOT is_known THEN 'pasien_tidak_dikenal' END,
               CASE WHEN tanggal_pendaftaran IS NULL THEN 'tanggal_kosong' END,
               CASE WHEN tanggal_pendaftaran < DATE '2024-01-01' OR tanggal_pendaftaran > DATE '2024-06-30' THEN 'tanggal_di_luar' END,
               CASE WHEN strftime(tanggal_pendaftaran, '%Y%m%d') <> substr(id_pendaftaran, 4, 8) THEN 'tanggal_beda_id' END,
               CASE WHEN poli_tujuan IS NULL OR regexp_full_match(poli_tujuan, '\s*') THEN 'poli_kosong' END,
               CASE WHEN metode_pembayaran IS NULL OR regexp_full_match(metode_pembayaran, '\s*') THEN 'pembayaran_kosong' END,
               CASE WHEN gejala IS NULL OR regexp_full_match(gejala, '\s*') THEN 'gejala_kosong' END
           ], lambda x: x IS NOT NULL)) AS alasan
    FROM v
)
SELECT * FROM r WHERE len(alasan) > 0
