-- with: _modern
SELECT biome, paired_biome,
       sum(neg * (tp - pos / 2.0)) / (any_value(p_total) * any_value(n_total)) AS auc
FROM roc GROUP BY biome, paired_biome
