SELECT min(item) AS destino, CAST(count(DISTINCT k) AS BIGINT) AS qtd_viagens FROM (SELECT DISTINCT v.k, upper(strip_accents(rtrim(coalesce(trim(item, ' '), '')))) AS ik, trim(item, ' ') AS item, v.valor_total
   FROM silver_viagem v, unnest(string_split(v.destinos, ',')) u(item) WHERE trim(item, ' ') <> '') GROUP BY ik
