SELECT id_viagem, nome_orgao_superior, data_inicio, data_fim, valor_total, duracao_dias FROM silver_viagem WHERE valor_total > 0
