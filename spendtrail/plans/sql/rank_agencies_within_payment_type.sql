SELECT tipo_pagamento, posicao, orgao_pagador, valor_total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tipo_pagamento ORDER BY valor_total DESC NULLS LAST, orgao_pagador) AS INTEGER) AS posicao
  FROM (SELECT l0.lab AS tipo_pagamento, l1.lab AS orgao_pagador, m.valor_total FROM (SELECT upper(strip_accents(rtrim(coalesce(tipo_pagamento, '')))) AS g0, upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g1, CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total FROM silver_pagamento_rows GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(tipo_pagamento, '')))) AS g, min(coalesce(tipo_pagamento, '')) AS lab FROM silver_pagamento_rows GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g, min(coalesce(nome_orgao_pagador, '')) AS lab FROM silver_pagamento_rows GROUP BY 1) l1 ON l1.g = m.g1)) WHERE posicao <= 3
