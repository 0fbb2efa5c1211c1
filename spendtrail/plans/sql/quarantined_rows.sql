SELECT 'raw_viagem' AS "table", identificador_do_processo_de_viagem AS id_viagem, list_filter([CASE WHEN bad_amount THEN 'invalid_amount' END, CASE WHEN bad_date THEN 'invalid_date' END, CASE WHEN bad_negative THEN 'negative_amount' END, CASE WHEN bad_repeated THEN 'repeated_id' END, CASE WHEN bad_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules FROM tv WHERE (bad_repeated OR bad_amount OR bad_date OR bad_negative OR bad_long) UNION ALL SELECT 'raw_trecho' AS "table", identificador_do_processo_de_viagem AS id_viagem, list_filter([CASE WHEN bad_amount THEN 'invalid_amount' END, CASE WHEN bad_date THEN 'invalid_date' END, CASE WHEN bad_sequence THEN 'invalid_sequence' END, CASE WHEN bad_negative THEN 'negative_amount' END, CASE WHEN bad_repeated_seq THEN 'repeated_sequence' END, CASE WHEN bad_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules FROM tr WHERE has_trip AND (bad_amount OR bad_date OR bad_sequence OR bad_negative OR bad_long OR bad_repeated_seq) UNION ALL SELECT 'raw_passagem' AS "table", identificador_do_processo_de_viagem AS id_viagem, list_filter([CASE WHEN bad_amount THEN 'invalid_amount' END, CASE WHEN bad_date THEN 'invalid_date' END, CASE WHEN bad_negative THEN 'negative_amount' END, CASE WHEN bad_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules FROM ps WHERE has_trip AND (bad_amount OR bad_date OR bad_negative OR bad_long) UNION ALL SELECT 'raw_pagamento' AS "table", identificador_do_processo_de_viagem AS id_viagem, list_filter([CASE WHEN bad_amount THEN 'invalid_amount' END, CASE WHEN bad_negative THEN 'negative_amount' END, CASE WHEN bad_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules FROM pg WHERE has_trip AND (bad_amount OR bad_negative OR bad_long)
