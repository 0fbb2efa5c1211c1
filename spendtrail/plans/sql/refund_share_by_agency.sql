SELECT orgao, devolucao, bruto, CASE WHEN bruto <> 0 THEN CAST(devolucao AS DOUBLE) / CAST(bruto AS DOUBLE) END AS participacao
FROM (SELECT min(nome_orgao_superior) AS orgao, CAST(sum(coalesce(valor_devolucao, 0)) AS DECIMAL(22,2)) AS devolucao,
  CAST(sum(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)) AS DECIMAL(24,2)) AS bruto
  FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))))
