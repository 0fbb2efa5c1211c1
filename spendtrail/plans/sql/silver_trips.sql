SELECT * EXCLUDE (k) FROM silver_viagem
