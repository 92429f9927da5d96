-- with: _modern, _fossil
SELECT id_sample, biome, distance, exp(-distance / 100) AS simi_score FROM fossil_scores
