-- with: _modern
SELECT id_sample, biome, simi_score, pnv FROM test_best
