-- with: _modern
SELECT observed_biome, predicted_biome,
       round_even(100.0 * n / nullif(sum(n) OVER (PARTITION BY observed_biome), 0), 0) AS percent
FROM confusion
