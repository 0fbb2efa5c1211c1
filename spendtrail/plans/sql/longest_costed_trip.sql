SELECT id_viagem, nome_orgao_superior AS orgao, duracao_dias, valor_total FROM silver_viagem
WHERE valor_total > 0 ORDER BY duracao_dias DESC NULLS LAST, id_viagem LIMIT 1
