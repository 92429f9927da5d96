WITH c AS (
  SELECT gx0, gy0, width, unnest(cells) AS code, unnest(range(0, len(cells))) AS i FROM biome_tiles)
SELECT gx0 + i % width AS gx, gy0 + i // width AS gy, code,
       CASE WHEN code BETWEEN 0 AND 32 THEN CAST(greatest(1, len(list_filter([0, 1, 2, 3, 4, 7, 8, 9, 13, 14, 15, 16, 17, 18, 19, 20, 22, 27, 28, 30, 31, 32], lambda b: b < code))) AS INTEGER) END AS class
FROM c WHERE code IS NOT NULL
