SELECT orgao, qtd_viagens, custo_registrado, valor_pago,
  CAST(custo_registrado - valor_pago AS DECIMAL(23,2)) AS diferenca FROM (
  SELECT min(v.nome_orgao_superior) AS orgao, CAST(count(*) AS BIGINT) AS qtd_viagens,
    CAST(sum(v.valor_total) AS DECIMAL(22,2)) AS custo_registrado,
    CAST(sum(coalesce(p.pago, 0)) AS DECIMAL(22,2)) AS valor_pago
  FROM silver_viagem v LEFT JOIN (SELECT k, sum(coalesce(valor, 0)) AS pago FROM silver_pagamento_rows GROUP BY k) p
    ON p.k = v.k
  GROUP BY upper(strip_accents(rtrim(coalesce(v.nome_orgao_superior, '')))))
