-- with: _dates
SELECT id_date, id_entity, entity_name, lab_num, age, error, depth, cc, entered_at
FROM clean_dates WHERE entered_at > TIMESTAMPTZ '2015-01-01 00:00:00+00'
