mc_dedup AS (SELECT DISTINCT * FROM modern_counts),
mc_long AS (
  SELECT id_sample, name, value
  FROM (UNPIVOT mc_dedup ON COLUMNS(* EXCLUDE (id_sample)) INTO NAME name VALUE value)
  WHERE value IS NOT NULL),
meta_ok AS (
  SELECT id_sample, id_site, id_entity, latitude, longitude,
         CASE pnv
           WHEN 'tundra' THEN 'TUND'
           WHEN 'desert' THEN 'DESE'
           WHEN 'steppe' THEN 'STEP'
           WHEN 'temperate evergreen needleleaf open woodland' THEN 'TENW'
           WHEN 'xerophytic woods/scrub' THEN 'XRTW'
           WHEN 'temperate deciduous broadleaf forest' THEN 'TDBF'
           WHEN 'cool mixed forest' THEN 'CMXF'
           WHEN 'cool evergreen needleleaf forest' THEN 'CMXF'
           WHEN 'cold evergreen needleleaf forest' THEN 'CONF'
           WHEN 'warm-temperate evergreen and mixed forest' THEN 'WTMF'
           WHEN 'cold deciduous forest' THEN 'CODF'
           ELSE pnv END AS pnv
  FROM modern_meta
  WHERE longitude > -10 AND longitude < 200 AND latitude > 15 AND latitude < 75
    AND pnv IS NOT NULL AND pnv <> 'not applicable'),
prepared AS (
  SELECT c.id_sample, m.id_site, m.id_entity, m.latitude, m.longitude, m.pnv, c.name, c.value
  FROM mc_long c JOIN meta_ok m ON c.id_sample = m.id_sample
  WHERE c.value > 0),
hill AS (
  SELECT id_sample, any_value(id_entity) AS id_entity, any_value(pnv) AS pnv,
         sum(value) * sum(value) / sum(value * value) AS n2,
         sum(value) * sum(value) >= 2 * sum(value * value) AS keep
  FROM prepared GROUP BY id_sample),
cand AS (
  SELECT id_sample, id_entity, pnv, md5('254:' || CAST(id_sample AS VARCHAR)) AS k
  FROM hill WHERE keep),
split AS (
  SELECT id_sample, id_entity, pnv,
         CASE WHEN row_number() OVER (PARTITION BY pnv ORDER BY k, id_sample)
                   <= round_even(CAST(0.7 AS DOUBLE) * count(*) OVER (PARTITION BY pnv), 0)
              THEN 'training' ELSE 'test' END AS role
  FROM cand),
train_rows AS (
  SELECT p.* FROM prepared p JOIN split s ON p.id_sample = s.id_sample WHERE s.role = 'training'),
supported AS (
  SELECT pnv, name, count(*) AS n_samples FROM train_rows GROUP BY pnv, name HAVING count(*) >= 10),
train_pct AS (
  SELECT r.id_sample, r.id_entity, r.pnv, r.name,
         100 * r.value / sum(r.value) OVER (PARTITION BY r.id_sample) AS percent
  FROM train_rows r SEMI JOIN supported s ON r.pnv = s.pnv AND r.name = s.name),
test_pct AS (
  SELECT p.id_sample, p.id_entity, p.pnv, p.name,
         100 * p.value / sum(p.value) OVER (PARTITION BY p.id_sample) AS percent
  FROM prepared p JOIN split s ON p.id_sample = s.id_sample WHERE s.role = 'test'),
nb AS (SELECT pnv, count(DISTINCT id_sample) AS n FROM train_pct GROUP BY pnv),
vocab AS (SELECT DISTINCT name FROM supported),
train_samples AS (SELECT DISTINCT pnv, id_sample FROM train_pct),
dense AS (
  SELECT ts.pnv, v.name, ts.id_sample, coalesce(t.percent, 0) AS percent
  FROM train_samples ts CROSS JOIN vocab v
  LEFT JOIN train_pct t ON t.id_sample = ts.id_sample AND t.name = v.name),
profiles AS (
  SELECT pnv AS biome, name, avg(percent) AS mean_taxa, stddev_samp(percent) AS sd_taxa
  FROM dense GROUP BY pnv, name),
codes AS (
  SELECT * FROM (VALUES ('TUND', 1), ('DESE', 2), ('STEP', 3), ('TENW', 4), ('XRTW', 5),
                        ('TDBF', 6), ('CMXF', 7), ('CONF', 8), ('WTMF', 9), ('CODF', 10)) v(code, rnk)),
test_scores AS (
  SELECT t.id_sample, p.biome,
         CASE WHEN count(*) = count((t.percent - p.mean_taxa) * (t.percent - p.mean_taxa)
                                    / ((p.sd_taxa + 0.5) * (p.sd_taxa + 0.5)))
              THEN sqrt(sum((t.percent - p.mean_taxa) * (t.percent - p.mean_taxa)
                            / ((p.sd_taxa + 0.5) * (p.sd_taxa + 0.5)))) END AS distance
  FROM test_pct t JOIN profiles p ON t.name = p.name
  WHERE p.biome IN (SELECT code FROM codes)
  GROUP BY t.id_sample, p.biome),
test_rs AS (
  SELECT s.id_sample, s.biome, round_even(exp(-s.distance / 100), 9) AS score, sp.pnv, sp.id_entity
  FROM test_scores s JOIN split sp ON s.id_sample = sp.id_sample),
test_best AS (
  SELECT r.id_sample, r.biome, r.score AS simi_score, r.pnv, r.id_entity
  FROM test_rs r JOIN (SELECT id_sample, max(score) AS mx FROM test_rs GROUP BY id_sample) x
    ON r.id_sample = x.id_sample AND r.score = x.mx),
observed AS (SELECT DISTINCT pnv FROM test_rs WHERE pnv IN (SELECT code FROM codes)),
pair_scores AS (
  SELECT a.biome, b.biome AS paired_biome, a.id_sample, 'positive' AS class, a.score
  FROM test_rs a JOIN test_rs b ON a.id_sample = b.id_sample
  WHERE a.biome = a.pnv AND b.biome <> a.biome AND b.biome IN (SELECT pnv FROM observed)
    AND a.score IS NOT NULL AND b.score IS NOT NULL
  UNION ALL
  SELECT a.biome, b.biome AS paired_biome, a.id_sample, 'negative' AS class, b.score
  FROM test_rs a JOIN test_rs b ON a.id_sample = b.id_sample
  WHERE a.biome = a.pnv AND b.biome <> a.biome AND b.biome IN (SELECT pnv FROM observed)
    AND a.score IS NOT NULL AND b.score IS NOT NULL),
score_counts AS (
  SELECT biome, paired_biome, score,
         count(*) FILTER (WHERE class = 'positive') AS pos,
         count(*) FILTER (WHERE class = 'negative') AS neg
  FROM pair_scores GROUP BY biome, paired_biome, score),
roc AS (
  SELECT biome, paired_biome, score AS cutpoint, pos, neg,
         CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
         CAST(sum(pos) OVER (PARTITION BY biome, paired_biome) AS BIGINT) AS p_total,
         CAST(sum(neg) OVER (PARTITION BY biome, paired_biome) AS BIGINT) AS n_total
  FROM score_counts
  WINDOW w AS (PARTITION BY biome, paired_biome ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
crit AS (SELECT *, tp * n_total - fp * p_total AS crit FROM roc),
chosen AS (
  SELECT c.biome, c.paired_biome, median(c.cutpoint) AS cutpoint
  FROM crit c JOIN (SELECT biome, paired_biome, max(crit) AS mx FROM crit GROUP BY ALL) b
    ON c.biome = b.biome AND c.paired_biome = b.paired_biome AND c.crit = b.mx
  GROUP BY c.biome, c.paired_biome),
cutpoints AS (
  SELECT ch.biome, ch.paired_biome, ch.cutpoint,
         count(*) FILTER (WHERE ps.class = 'positive' AND ps.score >= ch.cutpoint)
           / count(*) FILTER (WHERE ps.class = 'positive') AS sensitivity,
         (count(*) FILTER (WHERE ps.class = 'negative')
           - count(*) FILTER (WHERE ps.class = 'negative' AND ps.score >= ch.cutpoint))
           / count(*) FILTER (WHERE ps.class = 'negative') AS specificity
  FROM chosen ch JOIN pair_scores ps ON ch.biome = ps.biome AND ch.paired_biome = ps.paired_biome
  GROUP BY ch.biome, ch.paired_biome, ch.cutpoint),
thresholds AS (SELECT biome, min(cutpoint) AS threshold1 FROM cutpoints GROUP BY biome),
accepted AS (
  SELECT b.id_sample, b.id_entity, b.biome, b.simi_score, t.threshold1
  FROM test_best b JOIN thresholds t ON b.biome = t.biome
  WHERE b.simi_score > t.threshold1),
obs_vote AS (
  SELECT id_entity, pnv AS observed_biome FROM (
    SELECT id_entity, pnv, row_number() OVER (PARTITION BY id_entity ORDER BY n DESC, pnv) AS rk
    FROM (SELECT id_entity, pnv, count(DISTINCT id_sample) AS n
          FROM (SELECT DISTINCT id_sample, id_entity, pnv FROM test_rs) GROUP BY id_entity, pnv))
  WHERE rk = 1),
pred_vote AS (
  SELECT id_entity, biome AS predicted_biome FROM (
    SELECT id_entity, biome, row_number() OVER (PARTITION BY id_entity ORDER BY n DESC, biome) AS rk
    FROM (SELECT id_entity, biome, count(DISTINCT id_sample) AS n FROM accepted GROUP BY id_entity, biome))
  WHERE rk = 1),
comparison AS (
  SELECT p.id_entity, p.predicted_biome, o.observed_biome
  FROM pred_vote p JOIN obs_vote o ON p.id_entity = o.id_entity),
confusion AS (
  SELECT o.code AS observed_biome, p.code AS predicted_biome,
         CAST(o.rnk AS INTEGER) AS observed_rank, CAST(p.rnk AS INTEGER) AS predicted_rank,
         CAST((SELECT count(*) FROM comparison c
               WHERE c.observed_biome = o.code AND c.predicted_biome = p.code) AS BIGINT) AS n
  FROM codes o CROSS JOIN codes p),
