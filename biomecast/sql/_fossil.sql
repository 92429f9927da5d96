fossil_parsed AS (
  SELECT s.id_sample, s.id_entity, s.depth_cm,
         TRY_CAST(regexp_replace(s.age, '^\s+|\s+$', '', 'g') AS DOUBLE) AS age,
         e.latitude, e.longitude
  FROM fossil_samples s LEFT JOIN fossil_entities e ON s.id_entity = e.id_entity
  WHERE regexp_matches(regexp_replace(s.age, '^\s+|\s+$', '', 'g'),
                       '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
fossil_kept AS (
  SELECT * FROM fossil_parsed
  WHERE longitude > -10 AND longitude < 200 AND latitude > 15 AND latitude < 75 AND age <= 12000),
fossil_summed AS (
  SELECT id_sample, taxon, sum(count) AS count
  FROM (SELECT DISTINCT id_sample, taxon, count FROM fossil_counts WHERE count IS NOT NULL)
  GROUP BY id_sample, taxon),
fossil_rows AS (
  SELECT k.id_sample, k.id_entity, k.age, k.latitude, k.longitude, c.taxon AS name, c.count,
         sum(c.count) OVER (PARTITION BY c.id_sample) AS total
  FROM fossil_summed c JOIN fossil_kept k ON c.id_sample = k.id_sample),
fossil_pct AS (
  SELECT id_sample, id_entity, age, latitude, longitude, name, 100 * count / total AS percent
  FROM fossil_rows WHERE total > 0),
fossil_scores AS (
  SELECT t.id_sample, p.biome,
         CASE WHEN count(*) = count((t.percent - p.mean_taxa) * (t.percent - p.mean_taxa)
                                    / ((p.sd_taxa + 0.5) * (p.sd_taxa + 0.5)))
              THEN sqrt(sum((t.percent - p.mean_taxa) * (t.percent - p.mean_taxa)
                            / ((p.sd_taxa + 0.5) * (p.sd_taxa + 0.5)))) END AS distance
  FROM fossil_pct t JOIN profiles p ON t.name = p.name
  WHERE p.biome IN (SELECT code FROM codes)
  GROUP BY t.id_sample, p.biome),
fossil_rs AS (
  SELECT id_sample, biome, round_even(exp(-distance / 100), 9) AS score FROM fossil_scores),
fossil_best AS (
  SELECT r.id_sample, r.biome, r.score
  FROM fossil_rs r JOIN (SELECT id_sample, max(score) AS mx FROM fossil_rs GROUP BY id_sample) x
    ON r.id_sample = x.id_sample AND r.score = x.mx),
predictions AS (
  SELECT b.id_sample,
         CASE WHEN b.score > t.threshold1 THEN b.biome ELSE 'NONA' END AS predicted_biome,
         b.score AS simi_score, t.threshold1, k.id_entity, k.age, k.latitude, k.longitude
  FROM fossil_best b JOIN thresholds t ON b.biome = t.biome
  JOIN fossil_kept k ON b.id_sample = k.id_sample),
bin_centres AS (SELECT CAST(c AS DOUBLE) AS bincentre FROM range(0, 12001, 100) r(c)),
binned AS (
  SELECT p.id_sample, p.predicted_biome, p.id_entity, p.age, b.bincentre
  FROM predictions p JOIN bin_centres b
    ON b.bincentre - 100 <= p.age AND p.age < b.bincentre + 100),
slice_centres AS (SELECT CAST(c AS DOUBLE) AS centre FROM range(0, 12001, 1000) r(c)),
sliced AS (
  SELECT p.id_sample, p.predicted_biome, p.id_entity, p.age, p.simi_score, s.centre
  FROM predictions p JOIN slice_centres s
    ON s.centre - 150 <= p.age AND p.age <= s.centre + 150),
