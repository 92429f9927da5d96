-- with: _modern
SELECT pnv, code, n_samples, code IS NOT NULL AS usable FROM (
  SELECT m.pnv, CASE m.pnv
           WHEN 'tundra' THEN 'TUND' WHEN 'desert' THEN 'DESE' WHEN 'steppe' THEN 'STEP'
           WHEN 'temperate evergreen needleleaf open woodland' THEN 'TENW'
           WHEN 'xerophytic woods/scrub' THEN 'XRTW'
           WHEN 'temperate deciduous broadleaf forest' THEN 'TDBF'
           WHEN 'cool mixed forest' THEN 'CMXF' WHEN 'cool evergreen needleleaf forest' THEN 'CMXF'
           WHEN 'cold evergreen needleleaf forest' THEN 'CONF'
           WHEN 'warm-temperate evergreen and mixed forest' THEN 'WTMF'
           WHEN 'cold deciduous forest' THEN 'CODF' END AS code, count(*) AS n_samples
  FROM modern_meta m GROUP BY m.pnv)
