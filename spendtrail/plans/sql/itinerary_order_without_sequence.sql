, hinted AS (
  SELECT t.*, EXISTS (SELECT 1 FROM silver_trecho a WHERE a.k = t.k
                        AND upper(strip_accents(rtrim(a.destino_cidade))) = upper(strip_accents(rtrim(t.origem_cidade)))) AS continues
  FROM silver_trecho t),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY k ORDER BY origem_data NULLS LAST, continues,
      destino_data NULLS LAST, sequencia_trecho NULLS LAST, id_trecho) AS INTEGER) AS posicao_inferida
  FROM hinted)
SELECT p.id_trecho, p.id_viagem, p.posicao_inferida, p.origem_data, p.origem_cidade, p.destino_cidade,
  q.destino_cidade AS destino_anterior,
  upper(strip_accents(rtrim(coalesce(q.destino_cidade, '')))) = upper(strip_accents(rtrim(p.origem_cidade))) AS encadeado
FROM placed p LEFT JOIN placed q ON q.k = p.k AND q.posicao_inferida = p.posicao_inferida - 1
WHERE p.sequencia_trecho IS NULL
