-- with: _modern
WITH c AS (
  SELECT x0, y0, dx, dy, width, unnest(cells) AS code, unnest(range(0, len(cells))) AS i FROM biome_tiles),
centres AS (SELECT code, dx, dy, x0 + (i % width + 0.5) * dx AS x, y0 - (i // width + 0.5) * dy AS y FROM c),
points AS (SELECT s.id_sample, s.pnv, m.longitude AS lon, m.latitude AS lat FROM split s JOIN modern_meta m ON s.id_sample = m.id_sample),
hit AS (
  SELECT p.id_sample, t.code FROM points p JOIN centres t
    ON t.x - t.dx / 2 <= p.lon AND p.lon < t.x + t.dx / 2 AND t.y - t.dy / 2 < p.lat AND p.lat <= t.y + t.dy / 2)
SELECT p.id_sample, p.pnv, h.code, l.label, l.label = p.pnv AS agrees
FROM points p LEFT JOIN hit h ON p.id_sample = h.id_sample LEFT JOIN biome_legend l ON h.code = l.code
