SELECT id_viagem, nome_orgao_superior, valor_total FROM silver_viagem WHERE k NOT IN (SELECT k FROM silver_pagamento_rows)
