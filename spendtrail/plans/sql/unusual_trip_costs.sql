SELECT id_viagem, nome_orgao_superior, duracao_dias, valor_total, CAST(cents / 100.0 AS DECIMAL(12,2)) AS custo_diario,
  CAST((q[2] + 3 * (q[2] - q[1])) / 100.0 AS DECIMAL(14,2)) AS limite
FROM (SELECT *, quantile_disc(cents, [0.25, 0.75]) OVER (PARTITION BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, ''))))) AS q
  FROM (SELECT *, CAST((2 * CAST(valor_total * 100 AS BIGINT) + duracao_dias + 1) // (2 * (duracao_dias + 1)) AS BIGINT) AS cents
    FROM silver_viagem WHERE valor_total > 0 AND duracao_dias >= 0))
WHERE cents > q[2] + 3 * (q[2] - q[1])
