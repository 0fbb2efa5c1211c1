SELECT l0.lab AS orgao_pagador, l1.lab AS ug_pagadora, m.qtd_viagens, m.qtd_pagamentos, m.valor_total_pago, m.valor_medio_pagamento FROM (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g0, upper(strip_accents(rtrim(coalesce(nome_ug_pagadora, '')))) AS g1, CAST(count(DISTINCT k) AS BIGINT) AS qtd_viagens, CAST(count(*) AS BIGINT) AS qtd_pagamentos, CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total_pago, CASE WHEN count(valor) > 0 THEN CAST((CASE WHEN sum(valor) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(valor) * 1000000 AS HUGEINT)) + count(valor)) // (2 * count(valor))) / 1000000.0 AS DECIMAL(14,6)) END AS valor_medio_pagamento FROM silver_pagamento_rows GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g, min(coalesce(nome_orgao_pagador, '')) AS lab FROM silver_pagamento_rows GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_ug_pagadora, '')))) AS g, min(coalesce(nome_ug_pagadora, '')) AS lab FROM silver_pagamento_rows GROUP BY 1) l1 ON l1.g = m.g1
