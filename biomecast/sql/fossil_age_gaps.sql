-- with: _modern, _fossil
SELECT id_entity, id_sample, age,
       age - lag(age) OVER (PARTITION BY id_entity ORDER BY id_sample) AS gap
FROM (SELECT DISTINCT id_entity, id_sample, age FROM predictions)
