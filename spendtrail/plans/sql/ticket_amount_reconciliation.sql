SELECT * FROM (SELECT v.id_viagem, CAST(coalesce(v.valor_passagens, 0) AS DECIMAL(10,2)) AS valor_passagens,
  CAST(coalesce(b.total, 0) AS DECIMAL(21,2)) AS bilhetes,
  CAST(coalesce(v.valor_passagens, 0) - coalesce(b.total, 0) AS DECIMAL(22,2)) AS diferenca
FROM silver_viagem v LEFT JOIN (SELECT k, sum(coalesce(valor_passagem, 0) + coalesce(taxa_servico, 0)) AS total
  FROM silver_passagem_rows GROUP BY k) b ON b.k = v.k) WHERE diferenca <> 0
