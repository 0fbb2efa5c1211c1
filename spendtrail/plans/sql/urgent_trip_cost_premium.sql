SELECT *, CAST(custo_medio_urgente - custo_medio_regular AS DECIMAL(17,6)) AS diferenca FROM (
  SELECT min(orgao) AS orgao, min(meio) AS meio_transporte,
    CAST(count(*) FILTER (urgente) AS BIGINT) AS qtd_urgentes, CAST(count(*) FILTER (NOT urgente) AS BIGINT) AS qtd_regulares,
    CASE WHEN count(*) FILTER (urgente) > 0 THEN CAST((CASE WHEN sum(valor_total) FILTER (urgente) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor_total) FILTER (urgente) * 1000000 AS HUGEINT)) + count(*) FILTER (urgente)) // (2 * count(*) FILTER (urgente))) / 1000000.0 AS DECIMAL(16,6)) END AS custo_medio_urgente,
    CASE WHEN count(*) FILTER (NOT urgente) > 0 THEN CAST((CASE WHEN sum(valor_total) FILTER (NOT urgente) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor_total) FILTER (NOT urgente) * 1000000 AS HUGEINT)) + count(*) FILTER (NOT urgente)) // (2 * count(*) FILTER (NOT urgente))) / 1000000.0 AS DECIMAL(16,6)) END AS custo_medio_regular
  FROM (SELECT k, upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))) AS g, min(nome_orgao_superior) OVER (PARTITION BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, ''))))) AS orgao,
      valor_total, upper(strip_accents(trim(viagem_urgente, ' '))) = 'SIM' AS urgente FROM silver_viagem)
    JOIN (SELECT DISTINCT k, upper(strip_accents(rtrim(coalesce(meio_transporte, '')))) AS m, min(meio_transporte) OVER (PARTITION BY upper(strip_accents(rtrim(coalesce(meio_transporte, ''))))) AS meio FROM silver_trecho_rows) USING (k)
  GROUP BY g, m)
