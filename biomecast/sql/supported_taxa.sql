-- with: _modern
SELECT pnv, name, CAST(n_samples AS BIGINT) AS n_samples FROM supported
