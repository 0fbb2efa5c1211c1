SELECT min(identificador_do_processo_de_viagem) AS id_viagem, CAST(count(*) AS BIGINT) AS rows,
  count(DISTINCT (coalesce(identificador_do_processo_de_viagem, ''), coalesce(numero_da_proposta_pcdp, ''), coalesce(situacao, ''), coalesce(viagem_urgente, ''), coalesce(justificativa_urgencia_viagem, ''), coalesce(codigo_do_orgao_superior, ''), coalesce(nome_do_orgao_superior, ''), coalesce(codigo_orgao_solicitante, ''), coalesce(nome_orgao_solicitante, ''), coalesce(cpf_viajante, ''), coalesce(nome, ''), coalesce(cargo, ''), coalesce(funcao, ''), coalesce(descricao_funcao, ''), coalesce(periodo_data_de_inicio, ''), coalesce(periodo_data_de_fim, ''), coalesce(destinos, ''), coalesce(motivo, ''), coalesce(valor_diarias, ''), coalesce(valor_passagens, ''), coalesce(valor_devolucao, ''), coalesce(valor_outros_gastos, ''))) = 1 AS identical
FROM raw_viagem GROUP BY upper(strip_accents(rtrim(coalesce(identificador_do_processo_de_viagem, '')))) HAVING count(*) > 1
