-- with: _modern, _fossil
WITH known AS (
  SELECT s.id_sample, v.variable, v.v
  FROM split s JOIN modern_meta m ON s.id_sample = m.id_sample,
       LATERAL (VALUES ('mi', m.mi), ('map', m.map)) v(variable, v)
  WHERE s.role = 'training' AND v.v IS NOT NULL AND NOT isnan(v.v)),
modern_p AS (SELECT id_sample, name, 100 * value / sum(value) OVER (PARTITION BY id_sample) AS p FROM prepared),
optimum AS (
  SELECT k.variable, r.name, sum(r.p * k.v) / sum(r.p) AS u
  FROM modern_p r JOIN known k ON r.id_sample = k.id_sample GROUP BY ALL),
fit AS (
  SELECT variable, CASE WHEN min(x) < max(x) THEN regr_slope(v, x) END AS b,
         CASE WHEN min(x) < max(x) THEN regr_intercept(v, x) END AS a
  FROM (SELECT k.variable, k.id_sample, any_value(k.v) AS v, sum(r.p * o.u) / sum(r.p) AS x
        FROM known k JOIN modern_p r ON r.id_sample = k.id_sample
        JOIN optimum o ON o.variable = k.variable AND o.name = r.name GROUP BY ALL)
  GROUP BY variable),
raw AS (
  SELECT f.id_sample, o.variable, CASE WHEN sum(f.percent) <> 0 THEN sum(f.percent * o.u) / sum(f.percent) END AS x
  FROM fossil_pct f JOIN optimum o ON f.name = o.name GROUP BY ALL),
final AS (SELECT r.id_sample, r.variable, f.a + f.b * r.x AS v FROM raw r JOIN fit f ON r.variable = f.variable)
SELECT s.id_sample, s.id_entity, s.age, a.v AS mi, b.v AS map
FROM (SELECT DISTINCT id_sample, id_entity, age FROM fossil_pct) s
LEFT JOIN final a ON a.id_sample = s.id_sample AND a.variable = 'mi'
LEFT JOIN final b ON b.id_sample = s.id_sample AND b.variable = 'map'
