-- with: _modern, _fossil
SELECT b.bincentre, b.predicted_biome, t.num_entities,
       count(DISTINCT b.id_entity) AS num_matching,
       100.0 * count(DISTINCT b.id_entity) / t.num_entities AS percent
FROM binned b JOIN (SELECT bincentre, count(DISTINCT id_entity) AS num_entities FROM binned GROUP BY bincentre) t
  ON b.bincentre = t.bincentre
GROUP BY b.bincentre, b.predicted_biome, t.num_entities
