SELECT * EXCLUDE (k) FROM silver_passagem
