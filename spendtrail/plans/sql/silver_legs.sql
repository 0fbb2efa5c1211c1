SELECT * EXCLUDE (k, destino_pais) FROM silver_trecho
