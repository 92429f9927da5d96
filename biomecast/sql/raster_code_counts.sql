WITH c AS (SELECT unnest(cells) AS code FROM biome_tiles)
SELECT c.code, count(*) AS n_cells, l.code IS NOT NULL AS in_legend, any_value(l.label) AS label
FROM c LEFT JOIN biome_legend l ON c.code = l.code WHERE c.code IS NOT NULL GROUP BY c.code, l.code IS NOT NULL
