-- with: _modern, _fossil
WITH votes AS (
  SELECT centre, id_entity, predicted_biome, count(*) AS n, sum(CAST(simi_score AS DECIMAL(20, 9))) AS s, min(id_sample) AS first
  FROM sliced GROUP BY ALL),
won AS (
  SELECT centre, id_entity, predicted_biome,
         row_number() OVER (PARTITION BY centre, id_entity ORDER BY n DESC, s DESC, first) AS rk FROM votes)
SELECT w.centre, CAST(CAST(w.centre AS BIGINT) AS VARCHAR) || '±150yr' AS label, w.id_entity, e.longitude, e.latitude,
       w.predicted_biome,
       CASE w.predicted_biome
         WHEN 'XRTW' THEN '#E6706E' WHEN 'STEP' THEN '#FAD272' WHEN 'DESE' THEN '#F7FFCA' WHEN 'TDBF' THEN '#FFC0CB'
         WHEN 'TENW' THEN '#8FB83E' WHEN 'CODF' THEN '#58D68D' WHEN 'CMXF' THEN '#A2D9CE' WHEN 'CONF' THEN '#239B56'
         WHEN 'WTMF' THEN '#CCCCFF' WHEN 'TUND' THEN '#DFFF00' END AS colour
FROM won w JOIN fossil_entities e ON w.id_entity = e.id_entity
WHERE w.rk = 1
