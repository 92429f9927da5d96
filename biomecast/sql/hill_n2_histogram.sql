-- with: _modern
WITH b AS (SELECT min(n2) AS lo, max(n2) AS hi FROM hill),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 101) r(i)),
h AS (
  SELECT CASE WHEN b.hi > b.lo THEN least(CAST(floor((n2 - b.lo) / (b.hi - b.lo) * 100) AS INTEGER) + 1, 100)
              ELSE 1 END AS bin, count(*) AS n
  FROM hill, b GROUP BY 1)
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 100 AS lower,
       b.lo + bins.bin * (b.hi - b.lo) / 100 AS upper, CAST(coalesce(h.n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN b LEFT JOIN h ON h.bin = bins.bin
