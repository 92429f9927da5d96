-- with: _modern
SELECT biome, CAST(rk AS INTEGER) AS rank, name, mean_taxa FROM (
  SELECT biome, name, mean_taxa, row_number() OVER (PARTITION BY biome ORDER BY mean_taxa DESC, name) AS rk
  FROM profiles) WHERE rk <= 25
