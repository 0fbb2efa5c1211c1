SELECT l0.lab AS origem_uf, l1.lab AS destino_uf, m.qtd_trechos, m.diarias FROM (SELECT upper(strip_accents(rtrim(coalesce(origem_uf, '')))) AS g0, upper(strip_accents(rtrim(coalesce(destino_uf, '')))) AS g1, CAST(count(*) AS BIGINT) AS qtd_trechos, CAST(sum(numero_diarias) AS DECIMAL(20,2)) AS diarias FROM silver_trecho_rows GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(origem_uf, '')))) AS g, min(coalesce(origem_uf, '')) AS lab FROM silver_trecho_rows GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(destino_uf, '')))) AS g, min(coalesce(destino_uf, '')) AS lab FROM silver_trecho_rows GROUP BY 1) l1 ON l1.g = m.g1
