SELECT l0.lab AS orgao_superior, l1.lab AS orgao_pagador, m.qtd_pagamentos, m.valor_total FROM (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))) AS g0, upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g1, CAST(count(*) AS BIGINT) AS qtd_pagamentos, CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total FROM (SELECT p.*, v.nome_orgao_superior FROM silver_pagamento_rows p JOIN silver_viagem v ON v.k = p.k) GROUP BY 1, 2) m JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_superior, '')))) AS g, min(coalesce(nome_orgao_superior, '')) AS lab FROM (SELECT p.*, v.nome_orgao_superior FROM silver_pagamento_rows p JOIN silver_viagem v ON v.k = p.k) GROUP BY 1) l0 ON l0.g = m.g0 JOIN (SELECT upper(strip_accents(rtrim(coalesce(nome_orgao_pagador, '')))) AS g, min(coalesce(nome_orgao_pagador, '')) AS lab FROM (SELECT p.*, v.nome_orgao_superior FROM silver_pagamento_rows p JOIN silver_viagem v ON v.k = p.k) GROUP BY 1) l1 ON l1.g = m.g1
