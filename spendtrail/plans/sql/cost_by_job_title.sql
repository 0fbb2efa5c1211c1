SELECT min(cargo) AS cargo, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total, CASE WHEN count(valor_total) > 0 THEN CAST((CASE WHEN sum(valor_total) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor_total) * 1000000 AS HUGEINT)) + count(valor_total)) // (2 * count(valor_total))) / 1000000.0 AS DECIMAL(16,6)) END AS custo_medio
FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(cargo, ''))))
