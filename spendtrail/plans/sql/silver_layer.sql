-- The silver layer stated in plain SQL (DuckDB dialect), as a WITH prelude.
-- It restates the load rules independently of the DataFrame code, so the two
-- can be compared: collated keys, Brazilian amounts and dates, width and sign
-- checks, repeated ids and leg numbers, orphans and dense surrogate keys.
-- Queries append their own SELECT after this prelude.
WITH
tv0 AS (
  SELECT *,
    upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) AS k,
    nullif(trim(valor_diarias, ' '), '') AS a1, nullif(trim(valor_passagens, ' '), '') AS a2,
    nullif(trim(valor_devolucao, ' '), '') AS a3, nullif(trim(valor_outros_gastos, ' '), '') AS a4,
    nullif(trim(periodo_data_de_inicio, ' '), '') AS d1, nullif(trim(periodo_data_de_fim, ' '), '') AS d2
  FROM raw_viagem),
tv1 AS (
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
  FROM tv0),
tv AS (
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
  FROM tv1),
silver_viagem AS (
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
  FROM tv
  WHERE NOT (bad_amount OR bad_date OR bad_negative OR bad_long OR bad_repeated)),
pg0 AS (
  SELECT *,
    upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) AS k,
    nullif(trim(valor, ' '), '') AS a1
  FROM raw_pagamento),
pg AS (
  SELECT *,
    k IN (SELECT k FROM silver_viagem) AS has_trip,
    (a1 IS NOT NULL AND v1 IS NULL) AS bad_amount,
    coalesce(v1 < 0, false) AS bad_negative,
    coalesce(length(rtrim(identificador_do_processo_de_viagem)) > 20, false)
      OR coalesce(length(rtrim(numero_da_proposta_pcdp)) > 20, false)
      OR coalesce(length(rtrim(nome_do_orgao_pagador)) > 255, false)
      OR coalesce(length(rtrim(nome_da_unidade_gestora_pagadora)) > 255, false)
      OR coalesce(length(rtrim(tipo_de_pagamento)) > 50, false) AS bad_long
  FROM (SELECT *,
          CASE WHEN regexp_full_match(translate(a1, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
               THEN TRY_CAST(translate(a1, ',.', '.') AS DECIMAL(10,2)) END AS v1
        FROM pg0)),
silver_pagamento_rows AS (
  SELECT k,
    coalesce(identificador_do_processo_de_viagem, '') AS id_viagem,
    coalesce(numero_da_proposta_pcdp, '') AS num_proposta,
    coalesce(nome_do_orgao_pagador, '') AS nome_orgao_pagador,
    coalesce(nome_da_unidade_gestora_pagadora, '') AS nome_ug_pagadora,
    coalesce(tipo_de_pagamento, '') AS tipo_pagamento,
    v1 AS valor
  FROM pg WHERE has_trip AND NOT (bad_amount OR bad_negative OR bad_long)),
silver_pagamento AS (
  SELECT CAST(row_number() OVER (ORDER BY id_viagem NULLS FIRST, num_proposta NULLS FIRST,
      nome_orgao_pagador NULLS FIRST, nome_ug_pagadora NULLS FIRST, tipo_pagamento NULLS FIRST,
      valor NULLS FIRST) AS BIGINT) AS id_pagamento, *
  FROM silver_pagamento_rows),
ps0 AS (
  SELECT *,
    upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) AS k,
    nullif(trim(valor_da_passagem, ' '), '') AS a1, nullif(trim(taxa_de_servico, ' '), '') AS a2,
    nullif(trim(data_da_emissao_compra, ' '), '') AS d1
  FROM raw_passagem),
ps AS (
  SELECT *,
    k IN (SELECT k FROM silver_viagem) AS has_trip,
    (a1 IS NOT NULL AND v1 IS NULL) OR (a2 IS NOT NULL AND v2 IS NULL) AS bad_amount,
    (d1 IS NOT NULL AND e1 IS NULL) AS bad_date,
    coalesce(v1 < 0, false) OR coalesce(v2 < 0, false) AS bad_negative,
    coalesce(length(rtrim(identificador_do_processo_de_viagem)) > 20, false)
      OR coalesce(length(rtrim(meio_de_transporte)) > 50, false)
      OR coalesce(length(rtrim(pais_origem_ida)) > 60, false)
      OR coalesce(length(rtrim(uf_origem_ida)) > 40, false)
      OR coalesce(length(rtrim(cidade_origem_ida)) > 80, false)
      OR coalesce(length(rtrim(pais_destino_ida)) > 60, false)
      OR coalesce(length(rtrim(uf_destino_ida)) > 40, false)
      OR coalesce(length(rtrim(cidade_destino_ida)) > 80, false) AS bad_long
  FROM (SELECT *,
          CASE WHEN regexp_full_match(translate(a1, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
               THEN TRY_CAST(translate(a1, ',.', '.') AS DECIMAL(10,2)) END AS v1,
          CASE WHEN regexp_full_match(translate(a2, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
               THEN TRY_CAST(translate(a2, ',.', '.') AS DECIMAL(10,2)) END AS v2,
          CASE WHEN regexp_full_match(d1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(d1, '/0000')
               THEN CAST(try_strptime(d1, '%d/%m/%Y') AS DATE) END AS e1
        FROM ps0)),
silver_passagem_rows AS (
  SELECT k,
    coalesce(identificador_do_processo_de_viagem, '') AS id_viagem,
    coalesce(meio_de_transporte, '') AS meio_transporte,
    coalesce(pais_origem_ida, '') AS pais_origem_ida,
    coalesce(uf_origem_ida, '') AS uf_origem_ida,
    coalesce(cidade_origem_ida, '') AS cidade_origem_ida,
    coalesce(pais_destino_ida, '') AS pais_destino_ida,
    coalesce(uf_destino_ida, '') AS uf_destino_ida,
    coalesce(cidade_destino_ida, '') AS cidade_destino_ida,
    v1 AS valor_passagem, v2 AS taxa_servico, e1 AS data_emissao
  FROM ps WHERE has_trip AND NOT (bad_amount OR bad_date OR bad_negative OR bad_long)),
silver_passagem AS (
  SELECT CAST(row_number() OVER (ORDER BY id_viagem NULLS FIRST, meio_transporte NULLS FIRST,
      pais_origem_ida NULLS FIRST, uf_origem_ida NULLS FIRST, cidade_origem_ida NULLS FIRST,
      pais_destino_ida NULLS FIRST, uf_destino_ida NULLS FIRST, cidade_destino_ida NULLS FIRST,
      valor_passagem NULLS FIRST, taxa_servico NULLS FIRST, data_emissao NULLS FIRST) AS BIGINT) AS id_passagem, *
  FROM silver_passagem_rows),
tr0 AS (
  SELECT *,
    upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) AS k,
    nullif(trim(numero_diarias, ' '), '') AS a1,
    nullif(trim(origem_data, ' '), '') AS d1, nullif(trim(destino_data, ' '), '') AS d2,
    nullif(trim(sequencia_trecho, ' '), '') AS s1
  FROM raw_trecho),
tr1 AS (
  SELECT *,
    k IN (SELECT k FROM silver_viagem) AS has_trip,
    CASE WHEN regexp_full_match(translate(a1, ',.', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(translate(a1, ',.', '.') AS DECIMAL(10,2)) END AS v1,
    CASE WHEN regexp_full_match(d1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(d1, '/0000')
         THEN CAST(try_strptime(d1, '%d/%m/%Y') AS DATE) END AS e1,
    CASE WHEN regexp_full_match(d2, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(d2, '/0000')
         THEN CAST(try_strptime(d2, '%d/%m/%Y') AS DATE) END AS e2,
    CASE WHEN regexp_full_match(s1, '[0-9]+') THEN TRY_CAST(s1 AS INTEGER) END AS q1
  FROM tr0),
tr AS (
  SELECT *,
    (a1 IS NOT NULL AND v1 IS NULL) AS bad_amount,
    (d1 IS NOT NULL AND e1 IS NULL) OR (d2 IS NOT NULL AND e2 IS NULL) AS bad_date,
    (s1 IS NOT NULL AND q1 IS NULL) AS bad_sequence,
    coalesce(v1 < 0, false) AS bad_negative,
    coalesce(length(rtrim(identificador_do_processo_de_viagem)) > 20, false)
      OR coalesce(length(rtrim(origem_uf)) > 40, false)
      OR coalesce(length(rtrim(origem_cidade)) > 80, false)
      OR coalesce(length(rtrim(destino_uf)) > 40, false)
      OR coalesce(length(rtrim(destino_cidade)) > 80, false)
      OR coalesce(length(rtrim(meio_de_transporte)) > 50, false) AS bad_long,
    has_trip AND q1 IS NOT NULL AND count(*) OVER (PARTITION BY has_trip, k, q1) > 1 AS bad_repeated_seq
  FROM tr1),
silver_trecho_rows AS (
  SELECT k,
    coalesce(identificador_do_processo_de_viagem, '') AS id_viagem,
    q1 AS sequencia_trecho, e1 AS origem_data,
    coalesce(origem_uf, '') AS origem_uf, coalesce(origem_cidade, '') AS origem_cidade,
    e2 AS destino_data,
    coalesce(destino_uf, '') AS destino_uf, coalesce(destino_cidade, '') AS destino_cidade,
    coalesce(meio_de_transporte, '') AS meio_transporte,
    v1 AS numero_diarias, coalesce(destino_pais, '') AS destino_pais
  FROM tr
  WHERE has_trip AND NOT (bad_amount OR bad_date OR bad_sequence OR bad_negative OR bad_long OR bad_repeated_seq)),
silver_trecho AS (
  SELECT CAST(row_number() OVER (ORDER BY id_viagem NULLS FIRST, sequencia_trecho NULLS FIRST,
      origem_data NULLS FIRST, origem_uf NULLS FIRST, origem_cidade NULLS FIRST, destino_data NULLS FIRST,
      destino_uf NULLS FIRST, destino_cidade NULLS FIRST, meio_transporte NULLS FIRST,
      numero_diarias NULLS FIRST) AS BIGINT) AS id_trecho, *
  FROM silver_trecho_rows)
