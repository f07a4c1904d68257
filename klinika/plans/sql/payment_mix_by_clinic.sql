-- Registrations per clinic and payment method, with the method's share of the clinic.
WITH v AS (SELECT * FROM data_pendaftaran WHERE poli_tujuan IS NOT NULL),
t AS (SELECT poli_tujuan, count(DISTINCT id_pendaftaran) AS total FROM v GROUP BY 1)
SELECT v.poli_tujuan, v.metode_pembayaran, count(DISTINCT v.id_pendaftaran) AS kunjungan,
       count(DISTINCT v.id_pendaftaran) / any_value(t.total) AS pangsa
FROM v JOIN t USING (poli_tujuan)
GROUP BY 1, 2
