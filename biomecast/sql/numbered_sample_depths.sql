-- with: _dates
SELECT id_entity, id_sample, id, depth FROM numbered
