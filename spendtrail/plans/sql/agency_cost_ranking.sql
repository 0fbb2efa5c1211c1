SELECT *, CAST(rank() OVER (ORDER BY custo_total DESC NULLS LAST) AS INTEGER) AS posicao FROM (SELECT min(nome_orgao_superior) AS orgao, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))))
