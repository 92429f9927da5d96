-- with: _modern
WITH per AS (
  SELECT c.id_sample, count(*) AS n_rows FROM modern_counts c GROUP BY c.id_sample),
pos AS (SELECT DISTINCT id_sample FROM mc_long WHERE value > 0)
SELECT per.id_sample,
       CASE WHEN m.id_sample IS NULL THEN 'no_metadata'
            WHEN m.latitude IS NULL OR m.longitude IS NULL THEN 'no_position'
            WHEN NOT (m.longitude > -10 AND m.longitude < 200 AND m.latitude > 15 AND m.latitude < 75) THEN 'outside_region'
            WHEN m.pnv IS NULL OR m.pnv = 'not applicable' THEN 'no_label'
            ELSE 'no_positive_count' END AS reason,
       CAST(per.n_rows AS BIGINT) AS n_rows
FROM per LEFT JOIN modern_meta m ON per.id_sample = m.id_sample
WHERE per.id_sample NOT IN (SELECT id_sample FROM prepared)
