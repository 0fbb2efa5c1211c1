"""Quality and cost reports over a few made-up rows; expected rows were derived by hand."""

from decimal import Decimal

import pytest

from raw_rows import write_raw
from spendtrail.plans import approx, quality, trips

ID = "identificador_do_processo_de_viagem"
TRIPS = ([ID, "nome_do_orgao_superior", "nome", "periodo_data_de_inicio", "periodo_data_de_fim", "destinos", "valor_diarias", "valor_passagens", "viagem_urgente"], [
    ("1", "Órgão A", "Ana", "01/01/2025", "02/01/2025", "Natal/RN, Recife/PE , natal/rn", "100,00", "50,00", "SIM"),
    ("2", "ORGAO A ", "Bia", "31/02/2025", "02/01/25", "Recife/PE", "-1,00", "1.000", "NÃO"),
    ("3", "", "Bia", "2025-01-01", " 3/1/2025 ", "", "12,5\n", "123456789,00", "NÃO SEI"),  # a line end is not part of a number
    ("3", " ", "x", "", "", "", "abc", "", "")])
PAYMENTS = ([ID, "nome_do_orgao_pagador", "tipo_de_pagamento", "valor"], [
    ("1", "F", "DIÁRIAS", "10,00"), ("1", "F", "diarias", "20,00"), ("1", "F", "DIÁRIAS", "30,00"), ("1", "F", "DIÁRIAS", "30,00"),
    ("1", "F", "", "-5,00"), ("9", "F", " ", "x")])
LEGS = ([ID, "sequencia_trecho", "numero_diarias"], [("1", "1", "1,00"), ("1", "x", "-2,00"), ("1", "7\n", "")])
TICKETS = ([ID, "valor_da_passagem"], [("1", "5,00")])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_raw(spark, tmp_path_factory.mktemp("small"), {
        "raw_viagem": TRIPS, "raw_viagem_delta": (TRIPS[0], TRIPS[1][:1]), "raw_pagamento": PAYMENTS, "raw_trecho": LEGS, "raw_passagem": TICKETS})


@pytest.mark.parametrize("report, expected", [
    (trips.cost_by_single_destination, [("Natal/RN", 1, Decimal("75.00")), ("Recife/PE", 1, Decimal("75.00"))]),
    (approx.approx_payment_quantiles_by_type, [("DIÁRIAS", 4, Decimal("10.00"), Decimal("20.00"), Decimal("30.00"))]),
    (quality.empty_required_fields, [("raw_pagamento", "tipo_de_pagamento", 2), ("raw_viagem", "nome_do_orgao_superior", 2)]),
    (quality.negative_amounts, [("raw_pagamento", "valor", 1), ("raw_trecho", "numero_diarias", 1), ("raw_viagem", "valor_diarias", 1)]),
    (quality.over_width_values, [("raw_viagem", "viagem_urgente", 5, 1, 7)]),
    (quality.invalid_amounts, [("raw_viagem", "valor_diarias", 2), ("raw_viagem", "valor_passagens", 1)]),
    (quality.invalid_dates, [("raw_viagem", "periodo_data_de_fim", 1), ("raw_viagem", "periodo_data_de_inicio", 2)]),
])
def test_report(spark, folder, report, expected):
    found = [tuple(r) for r in report(spark, folder).collect()]
    assert sorted(r for r in found if r[-1] != 0) == expected


def test_one_rule_reads_only_its_columns(spark, folder):
    plan = quality.negative_amounts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "raw_passagem" in line]
    assert read and not any("data_da_emissao_compra" in line or "cidade_origem_ida" in line for line in read)


def test_repeated_rows(spark, folder):
    found = {tuple(r) for r in quality.exact_duplicate_raw_rows(spark, folder).collect()}
    assert ("raw_pagamento", 6, 5, 1, 1) in found and ("raw_viagem", 4, 4, 0, 0) in found


def test_blank_profile(spark, folder):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in quality.blank_field_profile(spark, folder).collect()}
    assert found["raw_viagem", "nome_do_orgao_superior"] == (4, 0, 1, 1, 2)
    assert found["raw_pagamento", "tipo_de_pagamento"] == (6, 0, 1, 1, 4)


def test_agency_spellings(spark, folder):
    found = {tuple(r) for r in quality.agency_name_variants(spark, folder).collect()}
    assert ("nome_do_orgao_superior", "ORGAO A ", 2, 2) in found and ("nome_do_orgao_pagador", "F", 1, 6) in found


def test_quarantine_keeps_every_column(spark, folder):
    import json
    from spendtrail.plans.common import layer
    from spendtrail.schemas import RAW_COLUMNS
    rows = quality.quarantine_rows(layer(spark, folder)).collect()
    assert rows and all(list(json.loads(r.raw_row)) == list(RAW_COLUMNS[r.table]) for r in rows)
