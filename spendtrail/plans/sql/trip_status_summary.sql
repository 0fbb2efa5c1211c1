SELECT min(situacao) AS situacao, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(situacao, ''))))
