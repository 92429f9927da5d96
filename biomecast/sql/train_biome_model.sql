-- with: _modern
SELECT biome, name, mean_taxa, sd_taxa FROM profiles
