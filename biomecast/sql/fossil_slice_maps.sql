-- with: _modern, _fossil
WITH g AS (
  SELECT centre, id_entity, predicted_biome, count(*) AS n_samples, sum(simi_score) AS score_sum,
         min(id_sample) AS first_id
  FROM sliced GROUP BY centre, id_entity, predicted_biome),
r AS (
  SELECT *, row_number() OVER (PARTITION BY centre, id_entity
                               ORDER BY n_samples DESC, score_sum DESC, first_id) AS rk FROM g)
SELECT r.centre, r.id_entity, e.latitude, e.longitude, r.predicted_biome,
       CAST(r.n_samples AS BIGINT) AS n_samples, r.score_sum
FROM r JOIN fossil_entities e ON r.id_entity = e.id_entity WHERE rk = 1
