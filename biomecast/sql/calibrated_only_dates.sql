-- with: _dates
SELECT id_date, id_entity, entity_name, lab_num, calibrated AS age,
       CASE WHEN error > 0 THEN error ELSE 1.0 END AS error, depth
FROM (SELECT *, TRY_CAST(regexp_extract(age_calib, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
             AS calibrated FROM fated)
WHERE fate IN ('no_age', 'not_a_number', 'missing_code') AND calibrated NOT IN (-777777, -888888, -999999)
