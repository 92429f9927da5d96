cells AS (
  SELECT gx0 + i % width AS gx, gy0 + i // width AS gy, x0 + (i % width + 0.5) * dx AS x,
         y0 - (i // width + 0.5) * dy AS y, code
  FROM (SELECT gx0, gy0, x0, y0, dx, dy, width, unnest(cells) AS code,
               unnest(range(0, len(cells))) AS i FROM biome_tiles)
  WHERE code IS NOT NULL),
edges AS (
  SELECT polygon_id, x AS x1, y AS y1,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
  FROM (SELECT DISTINCT * FROM land_rings)
  WINDOW w AS (PARTITION BY polygon_id, ring_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
row_edges AS (
  SELECT r.y, e.polygon_id, e.x1 + (r.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS xc
  FROM (SELECT DISTINCT y FROM cells) r JOIN edges e
    ON r.y >= least(e.y1, e.y2) AND r.y < greatest(e.y1, e.y2)
  WHERE (e.y1 > r.y) <> (e.y2 > r.y)),
on_land AS (
  SELECT DISTINCT gx, gy FROM (
    SELECT c.gx, c.gy, re.polygon_id, count(*) AS n
    FROM cells c JOIN row_edges re ON c.y = re.y AND c.x < re.xc
    GROUP BY c.gx, c.gy, re.polygon_id)
  WHERE n % 2 = 1),
