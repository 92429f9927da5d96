-- with: _modern
SELECT 'training' AS role, pnv, count(DISTINCT id_sample) AS n_samples FROM train_pct GROUP BY pnv
UNION ALL
SELECT 'test' AS role, pnv, count(DISTINCT id_sample) AS n_samples FROM test_pct GROUP BY pnv
