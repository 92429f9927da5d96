-- with: _raster
SELECT c.gx, c.gy, c.x, c.y, c.code, lg.label
FROM cells c SEMI JOIN on_land l ON c.gx = l.gx AND c.gy = l.gy
JOIN biome_legend lg ON c.code = lg.code
WHERE c.x BETWEEN (SELECT min(x) FROM land_rings) AND (SELECT max(x) FROM land_rings)
  AND c.y BETWEEN (SELECT min(y) FROM land_rings) AND (SELECT max(y) FROM land_rings)
