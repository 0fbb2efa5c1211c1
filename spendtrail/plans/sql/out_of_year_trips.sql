SELECT id_viagem, data_inicio, data_fim, coalesce(data_inicio < DATE '2025-01-01', false) AS starts_before,
  coalesce(data_fim > DATE '2025-12-31', false) AS ends_after FROM silver_viagem
WHERE coalesce(year(data_inicio) <> 2025, false) OR coalesce(year(data_fim) <> 2025, false)
