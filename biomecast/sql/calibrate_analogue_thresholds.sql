-- with: _modern
SELECT biome, threshold1 FROM thresholds
