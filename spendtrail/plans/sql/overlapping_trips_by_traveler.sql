SELECT a.id_viagem, a.nome_viajante, a.data_inicio, a.data_fim, a.valor_diarias, CAST(count(*) AS BIGINT) AS viagens_sobrepostas
FROM silver_viagem a JOIN silver_viagem b
  ON upper(strip_accents(rtrim(coalesce(a.nome_viajante, '')))) = upper(strip_accents(rtrim(coalesce(b.nome_viajante, '')))) AND a.k <> b.k AND a.data_inicio <= b.data_fim AND b.data_inicio <= a.data_fim
WHERE a.data_fim >= a.data_inicio AND b.data_fim >= b.data_inicio
  AND upper(strip_accents(rtrim(coalesce(a.nome_viajante, '')))) NOT IN ('', upper(strip_accents(rtrim(coalesce('Informações protegidas por sigilo', '')))))
GROUP BY ALL
