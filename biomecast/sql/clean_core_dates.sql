-- with: _dates
SELECT id_date, id_entity, entity_name, lab_num, age, error, depth, cc FROM clean_dates
