"""Streams kept current as files arrive: repeats retract counts, replays add nothing."""

from raw_rows import write_raw
from spendtrail.schemas import RAW_COLUMNS
from spendtrail.operators.silver import SilverLayer
from spendtrail.sources.tables import read_raw
from spendtrail.streaming import ledger as streaming_ledger, legs
from spendtrail.streaming.gold import gold_from_ledger, start_streaming_gold
from spendtrail.streaming.ledger import ledger_sink, read_ledger
from spendtrail.streaming.legs import leg_counts, start_leg_counts
from spendtrail.streaming.quality import quality_counts, start_quality_monitor

TRIP_COLS = ["identificador_do_processo_de_viagem", "nome_do_orgao_superior"]
LEG_COLS = ["identificador_do_processo_de_viagem", "sequencia_trecho", "destino_uf"]


def land(spark, landing, rows, table="raw_trecho", columns=LEG_COLS):
    """Append made-up rows as a new file in the landing folder."""
    full = [tuple(dict(zip(columns, r)).get(c, "") for c in RAW_COLUMNS[table]) for r in rows]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table])
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(str(landing))


def test_repeat_in_later_file_is_retracted(spark, tmp_path):
    # Made-up trips and legs arriving in two files.
    folder = write_raw(spark, tmp_path / "trips", {"raw_viagem": (TRIP_COLS, [("1", "A"), ("2", "B")])})
    keys = SilverLayer(read_raw(spark, folder, ("raw_viagem",))).trip_keys.checkpoint(eager=True)
    landing, ledger, ckpt = tmp_path / "landing", str(tmp_path / "ledger"), str(tmp_path / "ckpt")
    land(spark, landing, [("1", "1", "Bahia"), ("2", "1", "BAHIA"), ("2", "", "Acre"), ("9", "1", "Acre")])
    start_leg_counts(spark, str(landing), keys, ledger, ckpt).awaitTermination()
    assert {tuple(r) for r in leg_counts(spark, ledger).collect()} == {("BAHIA", 2), ("Acre", 1)}
    land(spark, landing, [("1 ", "01", "Bahia")])
    start_leg_counts(spark, str(landing), keys, ledger, ckpt).awaitTermination()
    assert {tuple(r) for r in leg_counts(spark, ledger).collect()} == {("BAHIA", 1), ("Acre", 1)}


def test_replayed_batch_counts_once(spark, tmp_path):
    path, schema = str(tmp_path / "ledger"), "k string, n long"
    add = ledger_sink(path, schema)
    assert read_ledger(spark, path, schema).count() == 0
    for batch_id, rows in ((0, [("a", 1), ("a", 2)]), (1, [("b", 5), ("a", -3)]), (1, [("b", 5), ("a", -3)]), (2, [("b", 1)])):
        add(spark.createDataFrame(rows, schema), batch_id)
    assert sorted(map(tuple, read_ledger(spark, path, schema).collect())) == [("a", 0), ("b", 6)]


def test_counts_survive_replays_and_merges(spark, tmp_path, monkeypatch):
    # Made-up legs: the second leg 1 of trip "a" comes three batches after the first, and its batch is replayed.
    monkeypatch.setattr(streaming_ledger, "MERGE_EVERY", 2)
    ledger, schema = str(tmp_path / "ledger"), "_k string, number string, uf_key string, uf string, legs long, valid long"
    add = streaming_ledger.counts_sink(ledger, legs.DELTA_SCHEMA, str(tmp_path / "checkpoint"), "_k", legs.state_changes)
    seen = []
    for batch_id, rows in enumerate([[("a", "1"), ("b", None)], [("b", None)], [("c", "1")], [("a", "1"), ("b", "2")], [("a", "1")]]):
        for _ in range(2):
            add(spark.createDataFrame([(*row, "ACRE", "Acre", 1, 1) for row in rows], schema), batch_id)
        seen.append(leg_counts(spark, ledger).first().qtd_trechos)
    assert seen == [2, 3, 4, 4, 4]
    assert list((tmp_path / "checkpoint" / "counts" / "merged").iterdir())


def test_payments_count_while_their_trip_is_unique(spark, tmp_path):
    # Made-up records: the payments of trip 1 arrive before it; a second row of trip 1 takes them out again.
    trips, pays, ledger, ckpt = (str(tmp_path / n) for n in ("trips", "pays", "ledger", "ckpt"))
    columns = ["identificador_do_processo_de_viagem", "nome_do_orgao_pagador", "valor"]

    def gold(new_trips, new_pays):
        land(spark, trips, new_trips, "raw_viagem", TRIP_COLS)
        land(spark, pays, new_pays, "raw_pagamento", columns)
        start_streaming_gold(spark, trips, pays, ledger, ckpt).awaitTermination()
        return sorted((r.orgao_pagador, r.qtd_viagens, r.qtd_pagamentos, str(r.valor_total_pago)) for r in gold_from_ledger(spark, ledger).collect())

    assert gold([("2", "A")], [("1", "Fundo", "10,00"), ("1", "FUNDO", "5,50"), ("2", "Caixa", "1,00")]) == [("Caixa", 1, 1, "1.00")]
    assert gold([("1", "A")], []) == [("Caixa", 1, 1, "1.00"), ("FUNDO", 1, 2, "15.50")]
    assert gold([("1", "A")], [("2", "Caixa", "2,00")]) == [("Caixa", 1, 2, "3.00")]


def test_quality_counts_follow_the_trip(spark, tmp_path):
    # Made-up records: nothing wrong at first, then a leg number twice, an orphan and a wrong amount.
    landing, ledger, ckpt = tmp_path / "landing", str(tmp_path / "ledger"), str(tmp_path / "ckpt")
    amounts = ["identificador_do_processo_de_viagem", "tipo_de_pagamento", "valor"]

    def counts(new_trips, new_legs, new_pays):
        land(spark, landing / "raw_viagem", new_trips, "raw_viagem", TRIP_COLS)
        land(spark, landing / "raw_trecho", new_legs)
        land(spark, landing / "raw_pagamento", new_pays, "raw_pagamento", amounts)
        land(spark, landing / "raw_passagem", [], "raw_passagem")
        start_quality_monitor(spark, str(landing), ledger, ckpt).awaitTermination()
        return sorted(map(tuple, quality_counts(spark, ledger).collect()))

    assert counts([("1", "A")], [("1", "1", "Bahia")], [("1", "DIÁRIAS", "1,00")]) == []
    assert counts([], [("1", "01", "Acre"), ("7", "1", "Acre")], [("1", "DIÁRIAS", "x")]) == [
        ("raw_pagamento", "invalid_amount", 1), ("raw_trecho", "orphan", 1), ("raw_trecho", "repeated_sequence", 2)]


def test_csv_stream_keeps_text_over_restarts(spark, tmp_path):
    from spendtrail.sinks.tables import TableStore
    from spendtrail.streaming.ingest import start_raw_ingest

    landing, store = tmp_path / "landing", TableStore(spark, str(tmp_path / "store"), "csv_stream")
    (landing / "raw_pagamento").mkdir(parents=True)
    expected = []
    for day in range(3):  # made-up files; the stream is stopped and started between them
        row = [f"{day}", 'a "b"; c', "x\r\ny\n", *[""] * 6, f"{day},00"]
        quoted = ";".join('"' + v.replace('"', '""') + '"' for v in row)
        (landing / "raw_pagamento" / f"day {day}.csv").write_bytes((";".join("h" * 10) + "\r\n" + f"{quoted}\r\n" * 2).encode("iso-8859-1"))
        expected += [row, row]
        start_raw_ingest(spark, str(landing), "raw_pagamento", store, str(tmp_path / "checkpoint")).awaitTermination()
        assert sorted(list(r) for r in store.read("raw_pagamento").collect()) == expected
