SELECT min(nome_orgao_superior) AS orgao, CAST(count(*) AS BIGINT) AS qtd_viagens,
  CAST(count(*) FILTER (WHERE upper(strip_accents(rtrim(coalesce(trim(viagem_urgente, ' '), '')))) = 'SIM') AS BIGINT) AS qtd_urgentes,
  count(*) FILTER (WHERE upper(strip_accents(rtrim(coalesce(trim(viagem_urgente, ' '), '')))) = 'SIM') / count(*) AS participacao
FROM silver_viagem GROUP BY upper(strip_accents(rtrim(coalesce(nome_orgao_superior, ''))))
