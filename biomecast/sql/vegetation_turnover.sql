-- with: _modern, _fossil
WITH ok AS (
  SELECT *, floor(age / 500) * 500 AS step FROM fossil_pct
  WHERE id_sample NOT IN (SELECT id_sample FROM fossil_pct WHERE percent < 0)),
n AS (SELECT id_entity, step, count(DISTINCT id_sample) AS n FROM ok GROUP BY ALL),
share AS (
  SELECT o.id_entity, o.step, o.name, sum(o.percent) / 100 / any_value(n.n) AS p
  FROM ok o JOIN n ON o.id_entity = n.id_entity AND o.step = n.step GROUP BY ALL),
pairs AS (SELECT a.id_entity, a.step FROM n a JOIN n b ON a.id_entity = b.id_entity AND b.step = a.step + 500),
taxa AS (
  SELECT DISTINCT p.id_entity, p.step, s.name FROM pairs p JOIN share s ON s.id_entity = p.id_entity AND s.step IN (p.step, p.step + 500)),
change AS (
  SELECT t.id_entity, t.step, sum((sqrt(coalesce(a.p, 0)) - sqrt(coalesce(b.p, 0))) ** 2) AS c
  FROM taxa t LEFT JOIN share a ON a.id_entity = t.id_entity AND a.step = t.step AND a.name = t.name
  LEFT JOIN share b ON b.id_entity = t.id_entity AND b.step = t.step + 500 AND b.name = t.name GROUP BY ALL)
SELECT CAST(step AS DOUBLE) AS step, count(*) AS n_entities, avg(c) AS mean_change FROM change GROUP BY step
