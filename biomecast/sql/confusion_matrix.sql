-- with: _modern
SELECT observed_biome, predicted_biome, observed_rank, predicted_rank, n FROM confusion
