-- Distinct registrations per clinic, one column per payment method.
SELECT poli_tujuan,
       count(DISTINCT CASE WHEN metode_pembayaran = 'Jaminan Kesehatan' THEN id_pendaftaran END) AS jaminan_kesehatan,
       count(DISTINCT CASE WHEN metode_pembayaran = 'Bayar Sendiri' THEN id_pendaftaran END) AS bayar_sendiri,
       count(DISTINCT CASE WHEN metode_pembayaran = 'Asuransi Perusahaan' THEN id_pendaftaran END) AS asuransi_perusahaan,
       count(DISTINCT CASE WHEN metode_pembayaran = 'Dompet Digital' THEN id_pendaftaran END) AS dompet_digital,
       count(DISTINCT CASE WHEN metode_pembayaran IS NULL OR metode_pembayaran NOT IN
             ('Jaminan Kesehatan', 'Bayar Sendiri', 'Asuransi Perusahaan', 'Dompet Digital') THEN id_pendaftaran END) AS lainnya
FROM data_pendaftaran WHERE poli_tujuan IS NOT NULL
GROUP BY 1
