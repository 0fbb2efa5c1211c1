SELECT 'silver_viagem' AS "table", CAST(count(*) AS BIGINT) AS raw_rows, CAST(0 AS BIGINT) AS orphans, CAST(count(*) FILTER (WHERE (bad_repeated OR bad_amount OR bad_date OR bad_negative OR bad_long)) AS BIGINT) AS quarantined, CAST(count(*) FILTER (WHERE NOT (bad_repeated OR bad_amount OR bad_date OR bad_negative OR bad_long)) AS BIGINT) AS written FROM tv UNION ALL SELECT 'silver_trecho', count(*), count(*) FILTER (WHERE NOT has_trip), count(*) FILTER (WHERE has_trip AND (bad_amount OR bad_date OR bad_sequence OR bad_negative OR bad_long OR bad_repeated_seq)), count(*) FILTER (WHERE has_trip AND NOT (bad_amount OR bad_date OR bad_sequence OR bad_negative OR bad_long OR bad_repeated_seq)) FROM tr UNION ALL SELECT 'silver_passagem', count(*), count(*) FILTER (WHERE NOT has_trip), count(*) FILTER (WHERE has_trip AND (bad_amount OR bad_date OR bad_negative OR bad_long)), count(*) FILTER (WHERE has_trip AND NOT (bad_amount OR bad_date OR bad_negative OR bad_long)) FROM ps UNION ALL SELECT 'silver_pagamento', count(*), count(*) FILTER (WHERE NOT has_trip), count(*) FILTER (WHERE has_trip AND (bad_amount OR bad_negative OR bad_long)), count(*) FILTER (WHERE has_trip AND NOT (bad_amount OR bad_negative OR bad_long)) FROM pg
