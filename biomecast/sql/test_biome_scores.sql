-- with: _modern
SELECT id_sample, biome, distance, exp(-distance / 100) AS simi_score FROM test_scores
