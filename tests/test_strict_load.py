"""Strict load: clean input publishes; any violation publishes nothing."""

import pytest

from raw_rows import write_raw
from spendtrail.operators.silver import SilverLayer
from spendtrail.plans.load import SilverLoadError, load_silver
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw

# Made-up clean records: every value parses and every child has its trip.
TRIPS = (["identificador_do_processo_de_viagem", "nome_do_orgao_superior", "valor_diarias"],
         [("1", "Órgão A", "10,00"), ("2", "Órgão B", "")])
LEGS = (["identificador_do_processo_de_viagem", "sequencia_trecho", "destino_uf"], [("1", "1", "Bahia"), ("1", "2", "Acre")])
TICKETS = (["identificador_do_processo_de_viagem", "valor_da_passagem"], [("2", "100,00")])
PAYMENTS = (["identificador_do_processo_de_viagem", "tipo_de_pagamento", "valor"], [("1", "DIÁRIAS", "10,00")])


def test_clean_input_publishes(spark, tmp_path):
    folder = write_raw(spark, tmp_path / "clean", {"raw_viagem": TRIPS, "raw_trecho": LEGS,
                                                   "raw_passagem": TICKETS, "raw_pagamento": PAYMENTS})
    store = TableStore(spark, root=str(tmp_path / "store"), database="strict_test")
    report = {r.table: r for r in load_silver(SilverLayer(read_raw(spark, folder)), store, mode="strict").collect()}
    assert report["silver_trecho"].written == 2 and report["silver_viagem"].quarantined == 0
    assert store.read("silver_pagamento").count() == 1

    dirty = write_raw(spark, tmp_path / "dirty", {"raw_viagem": (TRIPS[0], TRIPS[1] + [("3", "Órgão C", "abc")]),
                                                  "raw_trecho": LEGS, "raw_passagem": TICKETS,
                                                  "raw_pagamento": PAYMENTS})
    with pytest.raises(SilverLoadError) as err:
        load_silver(SilverLayer(read_raw(spark, dirty)), store, mode="strict")
    assert [tuple(r) for r in err.value.violations.collect()] == [("raw_viagem", "invalid_amount", 1)]
    assert store.read("silver_viagem").count() == 2
