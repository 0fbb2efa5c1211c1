"""Constraint checks catch injected violations and pass clean tables."""

from decimal import Decimal

import pytest

from spendtrail.operators.checks import (check_domain, check_foreign_key, check_non_negative, check_not_null,
                                         check_primary_key, check_unique)
from spendtrail.plans.load import check_published_silver, create_layers, load_silver, shared_layer
from spendtrail.schemas import TRIPS
from spendtrail.sinks.tables import TableStore


@pytest.fixture(scope="module")
def trips(spark):
    # Made-up silver trip rows.
    return spark.createDataFrame([("001", "Órgão A", "SIM", Decimal("1.00")), ("002", "Órgão B", "NÃO", None)],
                                 "id_viagem string, nome_orgao_superior string, viagem_urgente string, "
                                 "valor_diarias decimal(10,2)")


def test_primary_key(spark, trips):
    assert check_primary_key(trips, "t", ["id_viagem"]).count() == 0
    dup = trips.unionByName(spark.createDataFrame([("001 ", "x", "", None)], trips.schema))
    assert [r.key for r in check_primary_key(dup, "t", ["id_viagem"]).collect()] == ["001"]


def test_not_null_lets_empty_pass(spark, trips):
    rows = trips.unionByName(spark.createDataFrame([("003", None, "", None), ("004", "", "", None)], trips.schema))
    assert [r.key for r in check_not_null(rows, "t", ["nome_orgao_superior"]).collect()] == ["<null>"]


def test_non_negative_and_domain(spark, trips):
    rows = trips.unionByName(spark.createDataFrame([("005", "x", "URGENTE", Decimal("-1.00"))], trips.schema))
    assert [r.key for r in check_non_negative(rows, "t", ["valor_diarias"], ["id_viagem"]).collect()] == ["005"]
    assert [r.key for r in check_domain(rows, TRIPS, ["id_viagem"]).collect()] == ["005"]


def test_foreign_key_and_unique(spark, trips):
    legs = spark.createDataFrame([("001", 1), ("001", 1), ("002", None), ("002", None), ("009", 1)],
                                 "id_viagem string, sequencia_trecho int")
    assert [r.key for r in check_foreign_key(legs, trips, "l", "id_viagem", "id_viagem").collect()] == ["009"]
    assert [r.key for r in check_unique(legs, "l", ["id_viagem", "sequencia_trecho"]).collect()] == ["001|1"]


def test_published_layer_is_clean(spark, data_root, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "store"), database="checks_test")
    listing = {r.tableName for r in create_layers(spark, store).collect()}
    assert {"raw_viagem", "silver_viagem", "silver_trecho"} <= listing
    assert store.read("silver_trecho").count() == 0
    silver = shared_layer(spark, str(data_root / "sf0.001"))
    load_silver(silver, store)
    assert check_published_silver(store).count() == 0


def test_create_layers_keeps_or_resets(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "store"), database="layers_test")
    create_layers(spark, store)
    # Made-up raw trip row.
    store.write(spark.createDataFrame([("1",) + ("",) * 21], store.read("raw_viagem").schema), "raw_viagem")
    create_layers(spark, store)
    assert store.read("raw_viagem").count() == 1
    create_layers(spark, store, reset=True)
    assert store.read("raw_viagem").count() == 0
    assert store.read("silver_pagamento").columns[0] == "id_pagamento"


def test_each_value_is_parsed_once(spark):
    from spendtrail.operators.validate import typed_rows
    from spendtrail.schemas import SPECS, raw_schema

    for table, spec in SPECS.items():
        rows = spark.createDataFrame([], raw_schema(table)).repartition(2)  # an empty local table would be optimised away
        plan = typed_rows(rows, spec)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") == sum(f.kind != "text" for f in spec.fields)
