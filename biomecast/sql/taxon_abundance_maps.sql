-- with: _modern, _fossil
WITH ok AS (
  SELECT f.*, s.centre, CAST(floor(longitude / 5) * 5 AS DOUBLE) AS cell_x, CAST(floor(latitude / 5) * 5 AS DOUBLE) AS cell_y
  FROM fossil_pct f JOIN slice_centres s ON s.centre - 150 <= f.age AND f.age <= s.centre + 150
  WHERE id_sample NOT IN (SELECT id_sample FROM fossil_pct WHERE percent < 0)),
n AS (SELECT centre, id_entity, count(DISTINCT id_sample) AS n FROM ok GROUP BY ALL),
cells AS (SELECT centre, cell_x, cell_y, count(DISTINCT id_entity) AS n_entities FROM ok GROUP BY ALL)
SELECT o.centre, o.cell_x, o.cell_y, o.name, c.n_entities, sum(o.percent / n.n) / c.n_entities AS mean_percent
FROM ok o JOIN n ON o.centre = n.centre AND o.id_entity = n.id_entity
JOIN cells c ON c.centre = o.centre AND c.cell_x = o.cell_x AND c.cell_y = o.cell_y
GROUP BY o.centre, o.cell_x, o.cell_y, o.name, c.n_entities HAVING mean_percent > 0
