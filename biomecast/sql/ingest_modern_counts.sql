-- with: _modern
SELECT id_sample, name, value FROM mc_long
