-- with: _modern
SELECT biome, paired_biome, cutpoint, tp, fp, tp / p_total AS sensitivity,
       (n_total - fp) / n_total AS specificity,
       tp / p_total + (n_total - fp) / n_total AS youden
FROM roc
