-- with: _modern
SELECT id_sample, id_entity, pnv, name, percent FROM test_pct
