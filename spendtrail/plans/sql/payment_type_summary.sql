SELECT min(tipo_pagamento) AS tipo_pagamento, CAST(count(*) AS BIGINT) AS qtd_pagamentos,
  CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total, CASE WHEN count(valor) > 0 THEN CAST((CASE WHEN sum(valor) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor) * 1000000 AS HUGEINT)) + count(valor)) // (2 * count(valor))) / 1000000.0 AS DECIMAL(14,6)) END AS valor_medio
FROM silver_pagamento_rows GROUP BY upper(strip_accents(rtrim(coalesce(tipo_pagamento, ''))))
