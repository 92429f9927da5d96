-- with: _modern
SELECT id_sample, id_entity, biome, simi_score, threshold1 FROM accepted
