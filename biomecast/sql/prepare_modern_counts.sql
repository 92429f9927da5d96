-- with: _modern
SELECT id_sample, id_site, id_entity, latitude, longitude, pnv, name, value FROM prepared
