-- with: _modern, _fossil
WITH g AS (
  SELECT id_entity, age - lag(age) OVER (PARTITION BY id_entity ORDER BY id_sample) AS gap
  FROM (SELECT DISTINCT id_entity, id_sample, age FROM predictions)),
e AS (SELECT id_entity, avg(gap) AS m, count(*) AS n FROM g GROUP BY id_entity)
SELECT sum(m * n) / sum(n) AS resolution FROM e WHERE m IS NOT NULL
