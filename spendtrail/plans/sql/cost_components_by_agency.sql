SELECT min(nome_orgao_superior) AS orgao,
  CAST(sum(coalesce(valor_diarias, 0)) AS DECIMAL(20,2)) AS diarias, CAST(sum(coalesce(valor_passagens, 0)) AS DECIMAL(20,2)) AS passagens,
  CAST(sum(coalesce(valor_devolucao, 0)) AS DECIMAL(20,2)) AS devolucao, CAST(sum(coalesce(valor_outros_gastos, 0)) AS DECIMAL(20,2)) AS outros,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS total FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, ''))))
