-- with: _modern
WITH top AS (
  SELECT biome, name FROM (
    SELECT biome, name, row_number() OVER (PARTITION BY biome ORDER BY mean_taxa DESC, name) AS rk FROM profiles)
  WHERE rk <= 25),
vals AS (
  SELECT t.biome, t.name, coalesce(p.percent, 0) AS v
  FROM top t JOIN train_samples s ON s.pnv = t.biome
  LEFT JOIN train_pct p ON p.id_sample = s.id_sample AND p.name = t.name),
q AS (
  SELECT biome, name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, avg(v) AS mean
  FROM vals GROUP BY biome, name)
SELECT q.biome, q.name, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers,
       q.mean
FROM q JOIN vals v ON v.biome = q.biome AND v.name = q.name
GROUP BY q.biome, q.name, q.q1, q.median, q.q3, q.mean
