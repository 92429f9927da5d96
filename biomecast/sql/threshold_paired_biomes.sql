-- with: _modern
SELECT c.biome, c.paired_biome, t.threshold1
FROM cutpoints c JOIN thresholds t ON c.biome = t.biome AND c.cutpoint = t.threshold1
