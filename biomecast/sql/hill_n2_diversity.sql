-- with: _modern
SELECT id_sample, pnv, n2, keep FROM hill
