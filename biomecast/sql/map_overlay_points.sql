-- with: _modern, _fossil
SELECT DISTINCT s.role, s.id_entity, s.pnv AS biome, m.latitude, m.longitude
FROM split s JOIN modern_meta m ON s.id_sample = m.id_sample
UNION
SELECT DISTINCT 'fossil', id_entity, CAST(NULL AS VARCHAR), latitude, longitude FROM predictions
