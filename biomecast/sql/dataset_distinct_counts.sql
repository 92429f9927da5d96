-- with: _modern, _fossil
SELECT 'modern' AS dataset, count(DISTINCT id_site) AS n_sites,
       count(DISTINCT id_entity) AS n_entities, count(DISTINCT id_sample) AS n_samples FROM prepared
UNION ALL
SELECT 'fossil', CAST(NULL AS BIGINT), count(DISTINCT id_entity), count(DISTINCT id_sample) FROM fossil_pct
