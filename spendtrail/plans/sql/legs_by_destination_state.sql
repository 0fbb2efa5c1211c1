SELECT *, CAST(rank() OVER (ORDER BY qtd_trechos DESC) AS INTEGER) AS posicao FROM (SELECT min(destino_uf) AS destino_uf, CAST(count(*) AS BIGINT) AS qtd_trechos FROM silver_trecho_rows GROUP BY upper(strip_accents(rtrim(coalesce(destino_uf, '')))))
