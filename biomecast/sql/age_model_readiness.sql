-- with: _dates
WITH ds AS (SELECT id_entity, count(*) AS n, min(depth) AS lo, max(depth) AS hi FROM clean_dates GROUP BY id_entity),
hs AS (SELECT id_entity, count(*) AS n FROM hiatuses GROUP BY id_entity),
ss AS (SELECT n.id_entity, count(*) AS n,
              count(*) FILTER (WHERE n.depth >= ds.lo AND n.depth <= ds.hi) AS dated
       FROM numbered n LEFT JOIN ds ON n.id_entity = ds.id_entity GROUP BY n.id_entity)
SELECT e.id_entity, e.entity_name, CAST(coalesce(ds.n, 0) AS BIGINT) AS n_dates,
       CAST(coalesce(hs.n, 0) AS BIGINT) AS n_hiatuses, CAST(coalesce(ss.n, 0) AS BIGINT) AS n_samples,
       ds.lo AS min_date_depth, ds.hi AS max_date_depth, CAST(coalesce(ss.dated, 0) AS BIGINT) AS n_samples_dated
FROM fossil_entities e LEFT JOIN ds ON e.id_entity = ds.id_entity LEFT JOIN hs ON e.id_entity = hs.id_entity
LEFT JOIN ss ON e.id_entity = ss.id_entity
