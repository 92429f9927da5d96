-- with: _dates
SELECT id_entity, count(*) AS n_dates, min(age) AS min_age, max(age) AS max_age,
       min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
FROM clean_dates GROUP BY id_entity
