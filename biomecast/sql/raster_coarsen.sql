WITH c AS (SELECT gx0, gy0, width, unnest(cells) AS code, unnest(range(0, len(cells))) AS i FROM biome_tiles),
p AS (SELECT gx0 + i % width AS gx, gy0 + i // width AS gy, code FROM c WHERE code IS NOT NULL),
f AS (SELECT * FROM (VALUES (10), (20)) v(factor)),
k AS (SELECT factor, floor(gx / factor) AS cx, floor(gy / factor) AS cy, code, count(*) AS n
      FROM p CROSS JOIN f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY factor, cx, cy ORDER BY n DESC, code) AS rk,
             sum(n) OVER (PARTITION BY factor, cx, cy) AS n_cells FROM k)
SELECT CAST(factor AS INTEGER) AS factor, CAST(cx AS BIGINT) AS cx, CAST(cy AS BIGINT) AS cy, code,
       CAST(n_cells AS BIGINT) AS n_cells FROM r WHERE rk = 1
