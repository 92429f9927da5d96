WITH c AS (
  SELECT gx0, gy0, x0, y0, dx, dy, width, unnest(cells) AS code,
         unnest(range(0, len(cells))) AS i FROM biome_tiles)
SELECT gx0 + i % width AS gx, gy0 + i // width AS gy, x0 + (i % width + 0.5) * dx AS x,
       y0 - (i // width + 0.5) * dy AS y, code
FROM c WHERE code IS NOT NULL
