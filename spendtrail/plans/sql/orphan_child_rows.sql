SELECT 'raw_trecho' AS "table", min(rtrim(identificador_do_processo_de_viagem)) AS id_viagem, CAST(count(*) AS BIGINT) AS rows FROM tr WHERE NOT has_trip GROUP BY k UNION ALL SELECT 'raw_passagem' AS "table", min(rtrim(identificador_do_processo_de_viagem)) AS id_viagem, CAST(count(*) AS BIGINT) AS rows FROM ps WHERE NOT has_trip GROUP BY k UNION ALL SELECT 'raw_pagamento' AS "table", min(rtrim(identificador_do_processo_de_viagem)) AS id_viagem, CAST(count(*) AS BIGINT) AS rows FROM pg WHERE NOT has_trip GROUP BY k
