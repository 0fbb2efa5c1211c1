,
dv0 AS (
  SELECT *,
    upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) AS k,
    nullif(trim(valor_diarias, ' '), '') AS a1, nullif(trim(valor_passagens, ' '), '') AS a2,
    nullif(trim(valor_devolucao, ' '), '') AS a3, nullif(trim(valor_outros_gastos, ' '), '') AS a4,
    nullif(trim(periodo_data_de_inicio, ' '), '') AS d1, nullif(trim(periodo_data_de_fim, ' '), '') AS d2
  FROM raw_viagem_delta),
dv1 AS (
  SELECT *,
    CASE WHEN regexp_full_match(translate(a1, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(translate(a1, ',.', '.') AS DECIMAL(10,2)) END AS v1,
    CASE WHEN regexp_full_match(translate(a2, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(translate(a2, ',.', '.') AS DECIMAL(10,2)) END AS v2,
    CASE WHEN regexp_full_match(translate(a3, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(translate(a3, ',.', '.') AS DECIMAL(10,2)) END AS v3,
    CASE WHEN regexp_full_match(translate(a4, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(translate(a4, ',.', '.') AS DECIMAL(10,2)) END AS v4,
    CASE WHEN regexp_full_match(d1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(d1, '/0000')
         THEN CAST(try_strptime(d1, '%d/%m/%Y') AS DATE) END AS e1,
    CASE WHEN regexp_full_match(d2, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(d2, '/0000')
         THEN CAST(try_strptime(d2, '%d/%m/%Y') AS DATE) END AS e2
  FROM dv0),
dv AS (
  SELECT *,
    (a1 IS NOT NULL AND v1 IS NULL) OR (a2 IS NOT NULL AND v2 IS NULL)
      OR (a3 IS NOT NULL AND v3 IS NULL) OR (a4 IS NOT NULL AND v4 IS NULL) AS bad_amount,
    (d1 IS NOT NULL AND e1 IS NULL) OR (d2 IS NOT NULL AND e2 IS NULL) AS bad_date,
    coalesce(v1 < 0, false) AS bad_negative,
    coalesce(length(rtrim(identificador_do_processo_de_viagem)) > 20, false)
      OR coalesce(length(rtrim(numero_da_proposta_pcdp)) > 20, false)
      OR coalesce(length(rtrim(situacao)) > 50, false)
      OR coalesce(length(rtrim(viagem_urgente)) > 5, false)
      OR coalesce(length(rtrim(codigo_do_orgao_superior)) > 20, false)
      OR coalesce(length(rtrim(nome_do_orgao_superior)) > 255, false)
      OR coalesce(length(rtrim(nome)) > 255, false)
      OR coalesce(length(rtrim(cargo)) > 255, false)
      OR coalesce(length(rtrim(destinos)) > 4000, false)
      OR coalesce(length(rtrim(motivo)) > 4000, false) AS bad_long,
    count(*) OVER (PARTITION BY k) > 1 AS bad_repeated
  FROM dv1),
delta_viagem AS (
  SELECT k,
    coalesce(identificador_do_processo_de_viagem, '') AS id_viagem,
    coalesce(numero_da_proposta_pcdp, '') AS num_proposta,
    coalesce(situacao, '') AS situacao,
    coalesce(viagem_urgente, '') AS viagem_urgente,
    coalesce(codigo_do_orgao_superior, '') AS cod_orgao_superior,
    coalesce(nome_do_orgao_superior, '') AS nome_orgao_superior,
    coalesce(nome, '') AS nome_viajante,
    coalesce(cargo, '') AS cargo,
    e1 AS data_inicio, e2 AS data_fim,
    coalesce(destinos, '') AS destinos,
    coalesce(motivo, '') AS motivo,
    v1 AS valor_diarias, v2 AS valor_passagens, v3 AS valor_devolucao, v4 AS valor_outros_gastos,
    CAST(coalesce(v1, 0) + coalesce(v2, 0) - coalesce(v3, 0) + coalesce(v4, 0) AS DECIMAL(12,2)) AS valor_total,
    CAST(e2 - e1 AS INTEGER) AS duracao_dias
  FROM dv
  WHERE NOT (bad_amount OR bad_date OR bad_negative OR bad_long OR bad_repeated)),
merged_viagem AS (
  SELECT * FROM silver_viagem WHERE k NOT IN (SELECT k FROM delta_viagem)
  UNION ALL SELECT * FROM delta_viagem)
SELECT min(coalesce(p0.nome_do_orgao_pagador, '')) AS orgao_pagador, CAST(count(DISTINCT p0.k) AS BIGINT) AS qtd_viagens,
  CAST(count(*) AS BIGINT) AS qtd_pagamentos, CAST(sum(p0.v1) AS DECIMAL(20,2)) AS valor_total_pago,
  CASE WHEN count(p0.v1) > 0 THEN CAST((CASE WHEN sum(p0.v1) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(p0.v1) * 1000000 AS HUGEINT)) + count(p0.v1)) // (2 * count(p0.v1))) / 1000000.0 AS DECIMAL(14,6)) END AS valor_medio_pagamento
FROM (SELECT * FROM pg WHERE k IN (SELECT k FROM merged_viagem) AND NOT (bad_amount OR bad_negative OR bad_long)) p0 JOIN merged_viagem v ON v.k = p0.k
GROUP BY upper(strip_accents(rtrim(coalesce(p0.nome_do_orgao_pagador, ''))))
