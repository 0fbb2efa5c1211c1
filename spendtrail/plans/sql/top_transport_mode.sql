SELECT * FROM (SELECT min(meio_transporte) AS meio_transporte, CAST(count(*) AS BIGINT) AS qtd_trechos
FROM silver_trecho_rows GROUP BY upper(strip_accents(rtrim(coalesce(meio_transporte, ''))))) ORDER BY qtd_trechos DESC, meio_transporte LIMIT 1
