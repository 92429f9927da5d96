-- with: _modern, _fossil
SELECT id_sample, id_entity, depth_cm, age, latitude, longitude FROM fossil_parsed
