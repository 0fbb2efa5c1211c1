SELECT p.id_pagamento, p.id_viagem, p.nome_orgao_pagador, p.tipo_pagamento, p.valor,
  v.nome_orgao_superior, v.data_inicio, v.valor_total FROM silver_pagamento p JOIN silver_viagem v ON v.k = p.k
