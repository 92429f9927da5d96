-- with: _modern, _fossil
SELECT id_sample, id_entity, age, name, percent FROM fossil_pct
