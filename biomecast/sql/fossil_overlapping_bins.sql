-- with: _modern, _fossil
SELECT id_sample, predicted_biome, id_entity, age, bincentre FROM binned
