-- with: _modern, _fossil
WITH keep AS (
  SELECT * FROM binned b WHERE NOT EXISTS (
    SELECT 1 FROM binned n WHERE n.bincentre = b.bincentre AND n.id_entity = b.id_entity AND n.predicted_biome = 'NONA'))
SELECT bincentre, count(DISTINCT id_entity) AS num_entities,
       count(DISTINCT id_entity) FILTER (WHERE predicted_biome IN ('TDBF', 'CMXF', 'CONF', 'CODF')) AS num_matching,
       100.0 * count(DISTINCT id_entity) FILTER (WHERE predicted_biome IN ('TDBF', 'CMXF', 'CONF', 'CODF'))
         / count(DISTINCT id_entity) AS percent
FROM keep GROUP BY bincentre
