SELECT min(meio_transporte) AS meio_transporte, CAST(count(*) AS BIGINT) AS qtd_bilhetes,
  CAST(sum(valor_passagem) AS DECIMAL(20,2)) AS tarifas, CAST(sum(taxa_servico) AS DECIMAL(20,2)) AS taxas,
  CASE WHEN count(valor_passagem) > 0 THEN CAST((CASE WHEN sum(valor_passagem) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor_passagem) * 1000000 AS HUGEINT)) + count(valor_passagem)) // (2 * count(valor_passagem))) / 1000000.0 AS DECIMAL(14,6)) END AS tarifa_media FROM silver_passagem_rows GROUP BY upper(strip_accents(rtrim(coalesce(meio_transporte, ''))))
