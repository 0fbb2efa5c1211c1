SELECT id_viagem, nome_orgao_superior, data_inicio, duracao_dias, valor_total,
  CAST(coalesce(qtd_trechos, 0) AS BIGINT) AS qtd_trechos, CAST(coalesce(dias, 0) AS DECIMAL(20,2)) AS numero_diarias,
  CAST(coalesce(qtd_bilhetes, 0) AS BIGINT) AS qtd_bilhetes, CAST(coalesce(bilhetes, 0) AS DECIMAL(21,2)) AS valor_bilhetes,
  CAST(coalesce(qtd_pagamentos, 0) AS BIGINT) AS qtd_pagamentos, CAST(coalesce(pago, 0) AS DECIMAL(20,2)) AS valor_pago
FROM silver_viagem
LEFT JOIN (SELECT k, count(*) AS qtd_trechos, sum(numero_diarias) AS dias FROM silver_trecho_rows GROUP BY k) USING (k)
LEFT JOIN (SELECT k, count(*) AS qtd_bilhetes, sum(coalesce(valor_passagem, 0) + coalesce(taxa_servico, 0)) AS bilhetes FROM silver_passagem_rows GROUP BY k) USING (k)
LEFT JOIN (SELECT k, count(*) AS qtd_pagamentos, sum(valor) AS pago FROM silver_pagamento_rows GROUP BY k) USING (k)
