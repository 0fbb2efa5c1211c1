SELECT * FROM (SELECT min(nome_viajante) AS nome_viajante, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(nome_viajante, '')))))
ORDER BY custo_total DESC NULLS LAST, nome_viajante LIMIT 10
