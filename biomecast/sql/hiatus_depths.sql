-- with: _dates
SELECT id_date, id_entity, depth FROM hiatuses
