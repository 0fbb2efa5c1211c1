SELECT CAST(coalesce(n, 0) AS BIGINT) AS n_trechos, CAST(count(*) AS BIGINT) AS qtd_viagens
FROM silver_viagem v LEFT JOIN (SELECT k, count(*) AS n FROM silver_trecho_rows GROUP BY k) t ON t.k = v.k
GROUP BY 1
