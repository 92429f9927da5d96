-- with: _modern
SELECT id_entity, predicted_biome, observed_biome FROM comparison
