-- with: _modern, _fossil
SELECT 'NONA' AS measure, bincentre, count(DISTINCT id_entity) AS num_entities,
       count(DISTINCT id_entity) FILTER (WHERE predicted_biome = 'NONA') AS num_matching,
       100.0 * count(DISTINCT id_entity) FILTER (WHERE predicted_biome = 'NONA') / count(DISTINCT id_entity) AS percent
FROM binned GROUP BY bincentre
UNION ALL
SELECT 'FOREST', bincentre, count(DISTINCT id_entity),
       count(DISTINCT id_entity) FILTER (WHERE predicted_biome IN ('TDBF', 'CMXF', 'CONF', 'CODF')),
       100.0 * count(DISTINCT id_entity) FILTER (WHERE predicted_biome IN ('TDBF', 'CMXF', 'CONF', 'CODF'))
         / count(DISTINCT id_entity)
FROM binned GROUP BY bincentre
