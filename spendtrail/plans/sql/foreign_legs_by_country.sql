SELECT min(destino_pais) AS destino_pais, CAST(count(*) AS BIGINT) AS qtd_trechos,
  CAST(count(DISTINCT k) AS BIGINT) AS qtd_viagens FROM silver_trecho_rows
WHERE upper(strip_accents(rtrim(coalesce(destino_pais, '')))) NOT IN ('BRASIL', '') GROUP BY upper(strip_accents(rtrim(coalesce(destino_pais, ''))))
