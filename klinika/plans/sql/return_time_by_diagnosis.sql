-- Kaplan-Meier estimate of the share of cases whose patients haven't returned, per diagnosis and day.
WITH v AS (
    SELECT id_pasien, tanggal_pendaftaran AS hari, diagnosis
    FROM data_pendaftaran LEFT JOIN gejala_to_diagnosis USING (gejala)
    WHERE id_pasien <> 'P000' AND tanggal_pendaftaran BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), d AS (
    SELECT id_pasien, hari, lead(hari) OVER (PARTITION BY id_pasien ORDER BY hari) AS lagi
    FROM (SELECT DISTINCT id_pasien, hari FROM v)
), k AS (
    SELECT diagnosis, coalesce(lagi, DATE '2024-06-30') - hari AS lama, lagi IS NOT NULL AS kembali
    FROM (SELECT DISTINCT id_pasien, hari, diagnosis FROM v WHERE diagnosis IS NOT NULL) JOIN d USING (id_pasien, hari)
), t AS (
    SELECT a.diagnosis, a.lama, a.n, (SELECT count(*) FROM k WHERE k.diagnosis = a.diagnosis AND k.lama >= a.lama) AS r
    FROM (SELECT diagnosis, lama, count(*) AS n FROM k WHERE kembali GROUP BY ALL) AS a
)
SELECT diagnosis, CAST(lama AS INTEGER) AS hari, r AS berisiko, n AS kembali,
       product(1 - n / r) OVER (PARTITION BY diagnosis ORDER BY lama) AS belum_kembali
FROM t
