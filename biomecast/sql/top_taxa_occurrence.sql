-- with: _modern
WITH top AS (
  SELECT biome, name FROM (
    SELECT biome, name, row_number() OVER (PARTITION BY biome ORDER BY mean_taxa DESC, name) AS rk FROM profiles)
  WHERE rk <= 25)
SELECT t.biome, t.name,
       CAST((SELECT count(DISTINCT p.id_sample) FROM train_pct p
             WHERE p.pnv = t.biome AND p.name = t.name AND p.percent > 0) AS BIGINT) AS n_samples
FROM top t
