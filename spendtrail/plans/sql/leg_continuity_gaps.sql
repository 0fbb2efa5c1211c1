SELECT id_viagem, sequencia_anterior, sequencia_seguinte, destino_anterior, origem_seguinte FROM (
  SELECT min(id_viagem) OVER (PARTITION BY k) AS id_viagem, sequencia_trecho AS sequencia_anterior,
    lead(sequencia_trecho) OVER (PARTITION BY k ORDER BY sequencia_trecho) AS sequencia_seguinte,
    destino_cidade AS destino_anterior,
    lead(origem_cidade) OVER (PARTITION BY k ORDER BY sequencia_trecho) AS origem_seguinte
  FROM silver_trecho_rows WHERE sequencia_trecho IS NOT NULL)
WHERE sequencia_seguinte IS NOT NULL AND upper(strip_accents(rtrim(coalesce(destino_anterior, '')))) <> upper(strip_accents(rtrim(coalesce(origem_seguinte, ''))))
