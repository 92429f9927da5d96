-- with: _dates
SELECT id_date, id_entity, date_type, age_c14, fate AS reason FROM fated WHERE fate NOT IN ('date', 'hiatus')
