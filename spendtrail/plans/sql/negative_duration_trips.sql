SELECT id_viagem, data_inicio, data_fim, duracao_dias FROM silver_viagem WHERE duracao_dias < 0
