-- with: _dates
WITH c AS (
  SELECT id_entity, entered_at, 1 AS d, 0 AS h FROM clean_dates WHERE entered_at > TIMESTAMPTZ '2015-01-01 00:00:00+00'
  UNION ALL
  SELECT id_entity, entered_at, 0, 1 FROM hiatuses WHERE entered_at > TIMESTAMPTZ '2015-01-01 00:00:00+00')
SELECT c.id_entity, e.entity_name, CAST(sum(d) AS BIGINT) AS n_new_dates, CAST(sum(h) AS BIGINT) AS n_new_hiatuses,
       max(c.entered_at) AS last_entered_at
FROM c JOIN fossil_entities e ON c.id_entity = e.id_entity GROUP BY c.id_entity, e.entity_name
