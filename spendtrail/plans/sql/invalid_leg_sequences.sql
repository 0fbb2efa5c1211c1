SELECT sequencia_trecho AS value, CAST(count(*) AS BIGINT) AS rows FROM tr WHERE has_trip AND bad_sequence GROUP BY 1
