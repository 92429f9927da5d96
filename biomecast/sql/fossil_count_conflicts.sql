SELECT id_sample, taxon, count(*) AS n_counts, min(count) AS min_count,
       max(count) AS max_count, sum(count) AS sum_count
FROM (SELECT DISTINCT id_sample, taxon, count FROM fossil_counts WHERE count IS NOT NULL)
GROUP BY id_sample, taxon HAVING count(*) >= 2
