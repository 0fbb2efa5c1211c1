, a AS (SELECT l0.lab AS orgao, m.trimestre, m.qtd_viagens, m.custo_total FROM (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))) AS g0, date_trunc('quarter', data_inicio)::DATE AS trimestre, CAST(count(*) AS BIGINT) AS qtd_viagens, CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total FROM (SELECT * FROM silver_viagem WHERE data_inicio IS NOT NULL) GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))) AS g, min(coalesce(nome_orgao_superior, '')) AS lab FROM (SELECT * FROM silver_viagem WHERE data_inicio IS NOT NULL) GROUP BY 1) l0 ON l0.g = m.g0)
SELECT a.orgao, a.trimestre, a.qtd_viagens, a.custo_total, p.custo_total AS custo_anterior
FROM a LEFT JOIN a p ON p.orgao = a.orgao AND p.trimestre = (a.trimestre - INTERVAL 3 MONTH)::DATE
