, m AS (SELECT date_trunc('month', data_inicio)::DATE AS mes, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total FROM silver_viagem WHERE data_inicio IS NOT NULL GROUP BY 1)
SELECT m.mes, m.qtd_viagens, m.custo_total, p.custo_total AS custo_mes_anterior,
  CAST(m.custo_total - p.custo_total AS DECIMAL(23,2)) AS variacao
FROM m LEFT JOIN m p ON p.mes = (m.mes - INTERVAL 1 MONTH)::DATE
