WITH c AS (
  SELECT gx0, gy0, x0, y0, dx, dy, width, unnest(cells) AS code,
         unnest(range(0, len(cells))) AS i FROM biome_tiles),
p AS (SELECT gx0 + i % width AS gx, gy0 + i // width AS gy, x0 + (i % width + 0.5) * dx AS x,
             y0 - (i // width + 0.5) * dy AS y, code FROM c WHERE code IS NOT NULL),
b AS (SELECT min(x) AS x1, max(x) AS x2, min(y) AS y1, max(y) AS y2 FROM land_rings)
SELECT p.* FROM p, b WHERE p.x BETWEEN b.x1 AND b.x2 AND p.y BETWEEN b.y1 AND b.y2
