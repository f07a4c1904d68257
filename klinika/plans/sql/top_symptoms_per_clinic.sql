-- Each clinic's five most frequent symptoms, ties by symptom text.
WITH c AS (
    SELECT poli_tujuan, gejala, count(DISTINCT id_pendaftaran) AS kunjungan
    FROM data_pendaftaran WHERE poli_tujuan IS NOT NULL AND gejala IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY poli_tujuan ORDER BY kunjungan DESC, gejala COLLATE "C" ASC) AS INTEGER) AS peringkat
    FROM c
)
SELECT poli_tujuan, peringkat, gejala, kunjungan FROM r WHERE peringkat <= 5
