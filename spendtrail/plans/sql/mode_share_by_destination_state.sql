SELECT *, qtd_trechos / sum(qtd_trechos) OVER (PARTITION BY destino_uf) AS participacao FROM (SELECT l0.lab AS destino_uf, l1.lab AS meio_transporte, m.qtd_trechos FROM (SELECT upper(strip_accents(rtrim(coalesce(destino_uf, '')))) AS g0, upper(strip_accents(rtrim(coalesce(meio_transporte, '')))) AS g1, CAST(count(*) AS BIGINT) AS qtd_trechos FROM silver_trecho_rows GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(destino_uf, '')))) AS g, min(coalesce(destino_uf, '')) AS lab FROM silver_trecho_rows GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(meio_transporte, '')))) AS g, min(coalesce(meio_transporte, '')) AS lab FROM silver_trecho_rows GROUP BY 1) l1 ON l1.g = m.g1)
