SELECT min(meio_transporte) AS meio_transporte, CAST(count(*) AS BIGINT) AS qtd_bilhetes,
  avg(lead) AS antecedencia_media, CAST(min(lead) AS INTEGER) AS antecedencia_minima, CAST(max(lead) AS INTEGER) AS antecedencia_maxima
FROM (SELECT p.meio_transporte, v.data_inicio - p.data_emissao AS lead FROM silver_passagem_rows p JOIN silver_viagem v ON v.k = p.k
      WHERE v.data_inicio IS NOT NULL AND p.data_emissao IS NOT NULL) GROUP BY upper(strip_accents(rtrim(coalesce(meio_transporte, ''))))
