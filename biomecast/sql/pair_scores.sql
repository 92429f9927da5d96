-- with: _modern
SELECT biome, paired_biome, id_sample, class, score FROM pair_scores
