-- with: _modern
SELECT 100.0 * sum(hits) / sum(n) AS accuracy,
       avg(100.0 * hits / n) AS balanced_accuracy,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_entities
FROM (SELECT observed_biome, count(*) AS n,
             count(*) FILTER (WHERE predicted_biome = observed_biome) AS hits
      FROM comparison GROUP BY observed_biome)
