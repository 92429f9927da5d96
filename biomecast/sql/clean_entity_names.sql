WITH named AS (
  SELECT id_entity, entity_name,
         regexp_replace(strip_accents(replace(replace(replace(replace(entity_name, 'Ø', 'O'), 'ø', 'o'), 'Ł', 'L'), 'ł', 'l')),
                        '[^A-Za-z0-9_-]', '', 'g') AS clean_name
  FROM fossil_entities)
SELECT id_entity, entity_name, clean_name,
       count(DISTINCT id_entity) OVER (PARTITION BY clean_name) > 1 AS collides
FROM named
