SELECT * FROM (SELECT v.id_viagem, CAST(coalesce(v.valor_diarias, 0) AS DECIMAL(10,2)) AS valor_diarias,
  CAST(coalesce(p.pago, 0) AS DECIMAL(20,2)) AS diarias_pagas,
  CAST(coalesce(v.valor_diarias, 0) - coalesce(p.pago, 0) AS DECIMAL(21,2)) AS diferenca
FROM silver_viagem v LEFT JOIN (SELECT k, sum(coalesce(valor, 0)) AS pago FROM silver_pagamento_rows
  WHERE upper(strip_accents(rtrim(coalesce(tipo_pagamento, '')))) = 'DIARIAS' GROUP BY k) p ON p.k = v.k) WHERE diferenca <> 0
