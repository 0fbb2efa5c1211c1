SELECT t.id_trecho, t.id_viagem, i.issue FROM silver_trecho t JOIN silver_viagem v ON v.k = t.k,
  (VALUES ('before_start'), ('after_end'), ('arrives_before_departure')) i(issue)
WHERE (i.issue = 'before_start' AND t.origem_data < v.data_inicio)
   OR (i.issue = 'after_end' AND t.destino_data > v.data_fim)
   OR (i.issue = 'arrives_before_departure' AND t.destino_data < t.origem_data)
