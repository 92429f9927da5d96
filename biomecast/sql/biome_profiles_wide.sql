-- with: _modern
SELECT name, max(mean_taxa) FILTER (WHERE biome = 'TUND') AS mean_taxa_TUND, max(sd_taxa) FILTER (WHERE biome = 'TUND') AS sd_taxa_TUND, max(mean_taxa) FILTER (WHERE biome = 'DESE') AS mean_taxa_DESE, max(sd_taxa) FILTER (WHERE biome = 'DESE') AS sd_taxa_DESE, max(mean_taxa) FILTER (WHERE biome = 'STEP') AS mean_taxa_STEP, max(sd_taxa) FILTER (WHERE biome = 'STEP') AS sd_taxa_STEP, max(mean_taxa) FILTER (WHERE biome = 'TENW') AS mean_taxa_TENW, max(sd_taxa) FILTER (WHERE biome = 'TENW') AS sd_taxa_TENW, max(mean_taxa) FILTER (WHERE biome = 'XRTW') AS mean_taxa_XRTW, max(sd_taxa) FILTER (WHERE biome = 'XRTW') AS sd_taxa_XRTW, max(mean_taxa) FILTER (WHERE biome = 'TDBF') AS mean_taxa_TDBF, max(sd_taxa) FILTER (WHERE biome = 'TDBF') AS sd_taxa_TDBF, max(mean_taxa) FILTER (WHERE biome = 'CMXF') AS mean_taxa_CMXF, max(sd_taxa) FILTER (WHERE biome = 'CMXF') AS sd_taxa_CMXF, max(mean_taxa) FILTER (WHERE biome = 'CONF') AS mean_taxa_CONF, max(sd_taxa) FILTER (WHERE biome = 'CONF') AS sd_taxa_CONF, max(mean_taxa) FILTER (WHERE biome = 'WTMF') AS mean_taxa_WTMF, max(sd_taxa) FILTER (WHERE biome = 'WTMF') AS sd_taxa_WTMF, max(mean_taxa) FILTER (WHERE biome = 'CODF') AS mean_taxa_CODF, max(sd_taxa) FILTER (WHERE biome = 'CODF') AS sd_taxa_CODF
FROM profiles GROUP BY name
