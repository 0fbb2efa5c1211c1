"""The worked example of the load rules: small invented raw rows whose silver,
gold and question results were derived by hand."""

from decimal import Decimal

import pytest

from raw_rows import write_raw
from spendtrail.plans import gold, load, payments, questions, trips

# Made-up travel records for the test.
TRIPS = (["identificador_do_processo_de_viagem", "nome_do_orgao_superior", "periodo_data_de_inicio",
          "periodo_data_de_fim", "destinos", "valor_diarias", "valor_passagens", "valor_devolucao",
          "valor_outros_gastos"], [
    ("001", "Órgão Alfa", "01/03/2025", "05/03/2025", "Brasília/DF", "1.234,50", "800,00", "34,50", "0,00"),
    ("002", "Órgão Alfa", "10/03/2025", "10/03/2025", "Brasília/DF", " 500,00 ", "", "", ""),
    ("003", "Órgão Beta", "1/2/2025", "3/3/2025", "Recife/PE, Natal/RN", "3.000,00", "1.500,00", "0,00", "100,25"),
    ("004", "Órgão Gama", "01/01/2025", "31/12/2025", "Manaus/AM", "", "", "", ""),
    ("005", "Órgão Beta", "", "20/04/2025", "São Paulo/SP", "100,00", "0,00", "250,00", "0,00"),
    ("006", "", "10/05/2025", "08/05/2025", "São Paulo/SP", "1,005", "0,00", "0,00", "0,00"),
])
PAYMENTS = (["identificador_do_processo_de_viagem", "nome_do_orgao_pagador", "tipo_de_pagamento", "valor"], [
    ("001", "Fundo Único", "DIÁRIAS", "1.234,50"),
    ("001", "Fundo Único", "PASSAGEM", "800,00"),
    ("002", "FUNDO UNICO ", "DIÁRIAS", "500,00"),
    ("002", "Fundo Único", "PASSAGEM", ""),
    ("003", "Agência Sul", "DIÁRIAS", "2.300,00"),
    ("004", "Caixa Norte", "RESTITUIÇÃO", ""),
    ("999", "Agência Sul", "DIÁRIAS", "9.999,00"),
])
LEGS = (["identificador_do_processo_de_viagem", "sequencia_trecho", "destino_uf", "meio_de_transporte", "numero_diarias"], [
    ("001", "1", "Distrito Federal", "Aéreo", "4,00"),
    ("001", "2", "São Paulo", "Aéreo", "0,50"),
    ("002", "1", "SAO PAULO", "Veículo Oficial", "0,50"),
    ("003", " 1 ", "Pernambuco", "Veículo Oficial", ""),
    ("003", "", "São Paulo", "Veículo Oficial", "1,00"),
    ("003", "", "", "Inválido", "0,00"),
    ("999", "1", "Pernambuco", "Aéreo", "1,00"),
])
TICKETS = (["identificador_do_processo_de_viagem", "meio_de_transporte", "valor_da_passagem", "taxa_de_servico",
            "data_da_emissao_compra"], [
    ("001", "Aéreo", "800,00", "12,30", "20/02/2025"),
    ("003", "Aéreo", "1.500,00", "", ""),
    ("999", "Aéreo", "-1,00", "abc", "01/01/2025"),
])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_raw(spark, tmp_path_factory.mktemp("golden"), {
        "raw_viagem": TRIPS, "raw_pagamento": PAYMENTS, "raw_trecho": LEGS, "raw_passagem": TICKETS})


def test_silver_trips(spark, folder):
    rows = {r.id_viagem: r for r in load.silver_trips(spark, folder).collect()}
    assert sorted(rows) == ["001", "002", "003", "004", "005", "006"]
    assert [rows[i].valor_total for i in sorted(rows)] == [
        Decimal(v) for v in ("2000.00", "500.00", "4600.25", "0.00", "-150.00", "1.01")]
    assert [rows[i].duracao_dias for i in sorted(rows)] == [4, 0, 30, 364, None, -2]


def test_silver_children(spark, folder):
    assert load.silver_payments(spark, folder).count() == 6
    assert load.silver_legs(spark, folder).count() == 6
    tickets = load.silver_tickets(spark, folder).collect()
    assert sorted(r.id_viagem for r in tickets) == ["001", "003"]
    assert sorted(r.id_passagem for r in tickets) == [1, 2]


def test_gold(spark, folder):
    rows = {r.orgao_pagador: tuple(r) for r in gold.gold_payments_by_agency(spark, folder).collect()}
    assert rows == {
        "FUNDO UNICO ": ("FUNDO UNICO ", 2, 4, Decimal("2534.50"), Decimal("844.833333")),
        "Agência Sul": ("Agência Sul", 1, 1, Decimal("2300.00"), Decimal("2300.000000")),
        "Caixa Norte": ("Caixa Norte", 1, 1, None, None),
    }


def test_questions(spark, folder):
    assert [tuple(r) for r in questions.top_agencies_by_cost(spark, folder).collect()] == [
        ("Órgão Beta", Decimal("4450.25")), ("Órgão Alfa", Decimal("2500.00")), ("", Decimal("1.01")),
        ("Órgão Gama", Decimal("0.00"))]
    assert [(r.destinos, r.custo_medio) for r in questions.top_destinations_by_avg_cost(spark, folder).collect()] == [
        ("Recife/PE, Natal/RN", Decimal("4600.250000")), ("Brasília/DF", Decimal("1250.000000")),
        ("Manaus/AM", Decimal("0.000000"))]
    assert tuple(questions.longest_costed_trip(spark, folder).first()) == (
        "003", "Órgão Beta", 30, Decimal("4600.25"))
    assert tuple(questions.top_payment_type_by_avg(spark, folder).first()) == (
        "DIÁRIAS", 3, Decimal("1344.833333"))
    assert tuple(questions.top_transport_mode(spark, folder).first()) == ("Veículo Oficial", 3)
    assert tuple(questions.top_destination_state(spark, folder).first()) == ("SAO PAULO", 3)
    top = gold.top_paying_agency(spark, folder).first()
    assert (top.orgao_pagador, top.valor_total_pago) == ("FUNDO UNICO ", Decimal("2534.50"))


def test_load_report_law(spark, folder):
    report = {r.table: r for r in load.silver_build(spark, folder).collect()}
    for r in report.values():
        assert r.raw_rows == r.orphans + r.quarantined + r.written
    assert report["silver_pagamento"].orphans == 1
    assert report["silver_passagem"].written == 2


def test_rerun_gives_identical_keys(spark, folder):
    first = sorted(tuple(r) for r in load.silver_legs(spark, folder).collect())
    again = sorted(tuple(r) for r in load.silver_legs(spark, folder).collect())
    assert first == again


def test_silver_queries_publish_quarantine_and_counts(spark, folder):
    from spendtrail.sinks.tables import TableStore
    first = sorted(tuple(r) for r in load.silver_tickets(spark, folder).collect())
    assert sorted(tuple(r) for r in load.silver_tickets(spark, folder).collect()) == first
    store = TableStore(spark)
    assert sorted(tuple(r) for r in store.read("silver_passagem").collect()) == first
    assert [tuple(r) for r in store.read("audit_load_silver_passagem").collect()] == [("silver_passagem", 3, 1, 0, 2)]
    assert store.read("quarantine_silver_passagem").count() == 0


def test_fresh_layers(spark, folder):
    rows = load.fresh_layers(spark, folder).collect()
    assert {r.linhas for r in rows} == {0} and len({r.tabela for r in rows}) == 8
    assert [(r.posicao, r.coluna, r.tipo) for r in sorted(rows) if r.tabela == "silver_pagamento"] == [
        (1, "id_pagamento", "bigint"), (2, "id_viagem", "string"), (3, "num_proposta", "string"), (4, "nome_orgao_pagador", "string"),
        (5, "nome_ug_pagadora", "string"), (6, "tipo_pagamento", "string"), (7, "valor", "decimal(10,2)")]
    assert sorted(load.fresh_layers(spark, folder).collect()) == sorted(rows)


def test_payer_concentration(spark, folder):
    rows = {r.orgao_superior: tuple(r)[1:] for r in payments.payer_concentration_by_agency(spark, folder).collect()}
    assert rows == {
        "Órgão Alfa": (Decimal("2534.50"), Decimal("2534.50"), "FUNDO UNICO ", Decimal("2534.50"), 1.0),
        "Órgão Beta": (Decimal("2300.00"), Decimal("2300.00"), "Agência Sul", Decimal("2300.00"), 1.0),
        "Órgão Gama": (Decimal("0.00"), Decimal("0.00"), "Caixa Norte", Decimal("0.00"), None)}


def test_payment_lag(spark, folder):
    # Made-up bank orders; trip 001 ends on 5 March, trip 003 on 3 March, trip 999 does not exist.
    orders = [("001", "Fundo Único", "DIÁRIAS", "04/03/2025"), ("001 ", "FUNDO UNICO", "diarias", "15/03/2025"), ("003", "Fundo Único", "DIÁRIAS", "03/03/2025"),
              ("001", None, "PASSAGEM", "5/3/2025"), ("001", "Fundo Único", "DIÁRIAS", "31/02/2025"), ("999", "Fundo Único", "DIÁRIAS", "04/03/2025")]
    spark.createDataFrame(orders, "identificador_do_processo_de_viagem string, nome_do_orgao_pagador string, tipo_de_pagamento string, data_do_pagamento string") \
        .write.mode("overwrite").parquet(f"{folder}/ordem_bancaria.parquet")
    assert sorted(tuple(r) for r in payments.payment_lag_by_agency(spark, folder).collect()) == [
        ("", "PASSAGEM", 1, 0.0, 0, 0), ("FUNDO UNICO", "DIÁRIAS", 3, 3.0, 10, 10)]


def test_per_diem_rate(spark, folder):
    # Trip 001: 1234.50 over 4.00 + 0.50 days; trip 002: 500.00 over 0.50; trip 003: 2300.00 over 1.00.
    rows = {r.destino_uf: (r.numero_diarias, round(r.valor_pago, 4), round(r.valor_por_diaria, 4)) for r in payments.per_diem_rate_by_state(spark, folder).collect()}
    assert rows == {"Distrito Federal": (Decimal("4.00"), 1097.3333, 274.3333), "SAO PAULO": (Decimal("2.00"), 2937.1667, 1468.5833)}
