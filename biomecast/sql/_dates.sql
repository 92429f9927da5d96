dated AS (
  SELECT d.*, e.entity_name, e.latitude, e.id_entity IS NOT NULL AS has_entity,
         TRY_CAST(regexp_replace(d.age_c14, '^\s+|\s+$', '', 'g') AS DOUBLE) AS c14_raw,
         regexp_matches(coalesce(regexp_replace(d.age_c14, '^\s+|\s+$', '', 'g'), ''),
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS c14_ok,
         CASE WHEN regexp_matches(coalesce(regexp_replace(d.depth_cm, '^\s+|\s+$', '', 'g'), ''),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(d.depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS depth,
         coalesce(regexp_matches(d.date_type, 'hiatus|Hiatus'), false) AS is_hiatus,
         CASE WHEN NOT coalesce(regexp_matches(d.date_type, 'carbon|AMS|Counting|counting'), false) THEN 0
              WHEN e.latitude <= -15 THEN 3
              WHEN e.latitude > -15 AND e.latitude < 15 THEN 4
              ELSE 1 END AS cc
  FROM core_dates d LEFT JOIN fossil_entities e ON d.id_entity = e.id_entity),
fated AS (
  SELECT *,
         CASE WHEN c14_ok AND c14_raw NOT IN (-777777, -888888, -999999) THEN c14_raw END AS age,
         CASE WHEN NOT has_entity THEN 'no_entity'
              WHEN date_type IS NULL THEN 'no_type'
              WHEN is_hiatus THEN 'hiatus'
              WHEN age_c14 IS NULL OR contains(age_c14, 'not given') THEN 'no_age'
              WHEN NOT c14_ok THEN 'not_a_number'
              WHEN c14_raw IN (-777777, -888888, -999999) THEN 'missing_code'
              ELSE 'date' END AS fate
  FROM dated),
clean_dates AS (
  SELECT id_date, id_entity, entity_name, lab_num, age,
         CASE WHEN error > 0 THEN error ELSE 1.0 END AS error, depth, CAST(cc AS INTEGER) AS cc, entered_at
  FROM fated WHERE fate = 'date'),
hiatuses AS (SELECT id_date, id_entity, depth, entered_at FROM fated WHERE fate = 'hiatus'),
numbered AS (
  SELECT s.id_entity, s.id_sample,
         CAST(row_number() OVER (PARTITION BY s.id_entity ORDER BY s.depth_cm ASC NULLS LAST, s.id_sample) AS INTEGER) AS id,
         s.depth_cm AS depth
  FROM fossil_samples s SEMI JOIN fossil_entities e ON s.id_entity = e.id_entity),
