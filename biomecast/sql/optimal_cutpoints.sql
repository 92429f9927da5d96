-- with: _modern
SELECT biome, paired_biome, cutpoint, sensitivity, specificity FROM cutpoints
