-- with: _modern, _fossil
WITH g AS (
  SELECT centre, id_entity, predicted_biome, count(*) AS n_samples, sum(simi_score) AS score_sum,
         min(id_sample) AS first_id
  FROM sliced GROUP BY centre, id_entity, predicted_biome),
dom AS (
  SELECT centre, id_entity, predicted_biome FROM (
    SELECT *, row_number() OVER (PARTITION BY centre, id_entity
                                 ORDER BY n_samples DESC, score_sum DESC, first_id) AS rk FROM g)
  WHERE rk = 1),
seq AS (
  SELECT d.*, lag(centre) OVER (PARTITION BY id_entity ORDER BY centre DESC) AS from_centre,
         lag(predicted_biome) OVER (PARTITION BY id_entity ORDER BY centre DESC) AS from_biome
  FROM dom d)
SELECT s.id_entity, e.latitude, e.longitude, s.from_centre, s.centre AS to_centre,
       s.from_biome, s.predicted_biome AS to_biome
FROM seq s JOIN fossil_entities e ON s.id_entity = e.id_entity
WHERE s.from_biome IS NOT NULL AND s.from_biome <> s.predicted_biome
