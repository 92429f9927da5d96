-- with: _modern
SELECT id_sample, id_entity, pnv, role FROM split
