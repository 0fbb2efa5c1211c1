SELECT * FROM (SELECT l0.lab AS cidade_origem_ida, l1.lab AS cidade_destino_ida, m.qtd_bilhetes, m.tarifa_media FROM (SELECT upper(strip_accents(rtrim(coalesce(cidade_origem_ida, '')))) AS g0, upper(strip_accents(rtrim(coalesce(cidade_destino_ida, '')))) AS g1, CAST(count(*) AS BIGINT) AS qtd_bilhetes, CASE WHEN count(valor_passagem) > 0 THEN CAST((CASE WHEN sum(valor_passagem) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor_passagem) * 1000000 AS HUGEINT)) + count(valor_passagem)) // (2 * count(valor_passagem))) / 1000000.0 AS DECIMAL(14,6)) END AS tarifa_media FROM silver_passagem_rows GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(cidade_origem_ida, '')))) AS g, min(coalesce(cidade_origem_ida, '')) AS lab FROM silver_passagem_rows GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(cidade_destino_ida, '')))) AS g, min(coalesce(cidade_destino_ida, '')) AS lab FROM silver_passagem_rows GROUP BY 1) l1 ON l1.g = m.g1) ORDER BY qtd_bilhetes DESC, cidade_origem_ida, cidade_destino_ida LIMIT 10
