-- Visits of one patient with fewer than 14 days between neighbouring dates form an episode.
WITH v AS (
    SELECT id_pasien, tanggal_pendaftaran AS hari, id_pendaftaran, poli_tujuan, diagnosis
    FROM data_pendaftaran LEFT JOIN gejala_to_diagnosis USING (gejala)
    WHERE id_pasien IS NOT NULL AND id_pasien <> 'P000' AND tanggal_pendaftaran IS NOT NULL
), d AS (
    SELECT id_pasien, hari,
           CASE WHEN hari - lag(hari) OVER (PARTITION BY id_pasien ORDER BY hari) < 14 THEN 0 ELSE 1 END AS awal
    FROM (SELECT DISTINCT id_pasien, hari FROM v)
), e AS (
    SELECT id_pasien, hari, sum(awal) OVER (PARTITION BY id_pasien ORDER BY hari) AS episode FROM d
)
SELECT id_pasien, min(hari) AS mulai, max(hari) AS selesai, count(DISTINCT id_pendaftaran) AS kunjungan,
       coalesce(list_sort(list(DISTINCT poli_tujuan) FILTER (poli_tujuan IS NOT NULL)), []) AS poli,
       coalesce(list_sort(list(DISTINCT diagnosis) FILTER (diagnosis IS NOT NULL)), []) AS diagnosis
FROM v JOIN e USING (id_pasien, hari)
GROUP BY id_pasien, episode
