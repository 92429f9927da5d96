-- with: _modern, _fossil
WITH g AS (
  SELECT centre, id_entity, predicted_biome, count(*) AS n, sum(simi_score) AS score_sum, min(id_sample) AS first_id
  FROM sliced GROUP BY ALL),
cores AS (
  SELECT g.centre, g.id_entity, e.longitude, e.latitude, g.predicted_biome
  FROM g JOIN fossil_entities e ON g.id_entity = e.id_entity
  QUALIFY row_number() OVER (PARTITION BY g.centre, g.id_entity ORDER BY n DESC, score_sum DESC, first_id) = 1),
cells AS (SELECT i - 9.5 AS x, j + 15.5 AS y FROM range(0, 210) a(i), range(0, 60) b(j)),
edges AS (
  SELECT polygon_id, x AS x1, y AS y1, coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
  FROM (SELECT DISTINCT * FROM land_rings)
  WINDOW w AS (PARTITION BY polygon_id, ring_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
land AS (
  SELECT DISTINCT x, y FROM (
    SELECT c.x, c.y, e.polygon_id FROM cells c JOIN edges e
      ON (e.y1 > c.y) <> (e.y2 > c.y) AND c.x < e.x1 + (c.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL HAVING count(*) % 2 = 1)),
near AS (
  SELECT centre, x, y, id_entity, predicted_biome,
         2 * 6371 * asin(sqrt(sin(radians(latitude - y) / 2) ** 2
           + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longitude - x) / 2) ** 2)) AS distance_km
  FROM land, cores)
SELECT centre, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, id_entity, predicted_biome, distance_km
FROM near WHERE distance_km <= 500
QUALIFY row_number() OVER (PARTITION BY centre, x, y ORDER BY round(distance_km, 3), id_entity) = 1
