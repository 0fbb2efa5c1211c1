SELECT min(destino_uf) AS destino_uf, CAST(count(*) AS BIGINT) AS qtd_trechos,
  CAST(count(DISTINCT k) AS BIGINT) AS qtd_viagens, CAST(sum(numero_diarias) AS DECIMAL(20,2)) AS diarias
FROM silver_trecho_rows GROUP BY upper(strip_accents(rtrim(coalesce(destino_uf, ''))))
