-- with: _dates
WITH years AS (SELECT CAST(t AS DOUBLE) AS t, 0.9 * t + 150 * sin(t / 150) AS m, 10 + t / 1000 AS s FROM range(0, 55001, 10) r(t)),
weighed AS (
  SELECT d.id_date, y.t,
         exp(0 - pow(d.age - y.m - o.o, 2) / (2 * (pow(d.error, 2) + pow(y.s, 2)))) / sqrt(pow(d.error, 2) + pow(y.s, 2)) AS w,
         min(y.m + o.o) OVER p AS least, max(y.m + o.o) OVER p AS most, d.age
  FROM clean_dates d, LATERAL (SELECT CASE d.cc WHEN 3 THEN 40 WHEN 4 THEN 20 ELSE 0 END AS o) o, years y
  WHERE d.cc <> 0 WINDOW p AS (PARTITION BY d.id_date)),
summed AS (
  SELECT id_date, t, sum(w) OVER (PARTITION BY id_date ORDER BY t) / sum(w) OVER (PARTITION BY id_date) AS c
  FROM weighed WHERE age BETWEEN least AND most),
steps AS (SELECT *, lag(c) OVER (PARTITION BY id_date ORDER BY t) AS before FROM summed),
hit AS (
  SELECT s.id_date, q.q, CASE WHEN s.before IS NULL THEN s.t ELSE s.t - 10 * (s.c - q.q) / (s.c - s.before) END AS t
  FROM steps s, (VALUES (0.025), (0.5), (0.975)) q(q) WHERE s.c >= q.q AND (s.before IS NULL OR s.before < q.q)),
found AS (
  SELECT id_date, max(t) FILTER (WHERE q = 0.5) AS calendar_age, max(t) FILTER (WHERE q = 0.025) AS lower,
         max(t) FILTER (WHERE q = 0.975) AS upper FROM hit GROUP BY id_date)
SELECT d.id_date, d.id_entity, d.depth, d.cc, CASE WHEN d.cc = 0 THEN d.age ELSE f.calendar_age END AS calendar_age,
       CASE WHEN d.cc = 0 THEN d.age - 1.96 * d.error ELSE f.lower END AS lower,
       CASE WHEN d.cc = 0 THEN d.age + 1.96 * d.error ELSE f.upper END AS upper
FROM clean_dates d LEFT JOIN found f ON d.id_date = f.id_date
