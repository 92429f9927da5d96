-- with: _dates
SELECT id_date, date_type, latitude, CAST(cc AS INTEGER) AS cc FROM dated WHERE has_entity
