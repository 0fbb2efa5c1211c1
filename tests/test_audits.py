"""Audits and trip facts against plain counts over made-up rows with hot groups."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from raw_rows import write_raw
from spendtrail.operators.ranks import exact_quantiles
from spendtrail.plans import audits, gold
from test_golden import LEGS, PAYMENTS, TICKETS, TRIPS


def test_exact_quantiles_equal_sorted_lists(spark):
    draw = random.Random(2)
    groups = {"hot": [draw.choice([7, 7, draw.randint(0, 10**11), draw.randint(0, 50_000)]) for _ in range(3000)], "one": [10**12 - 1], "same": [5] * 40, "": [0, 1, 2, 3, None]}
    shares = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(1))
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(None, 1)], "g string, v bigint")
    found = {r.g: r.quantiles for r in exact_quantiles(df, "g", F.col("v"), shares).collect()}
    ranked = {g: sorted(v for v in values if v is not None) for g, values in groups.items()}
    assert found == {g: [values[math.ceil(share * len(values)) - 1] for share in shares] for g, values in ranked.items()}


def test_overlaps_equal_pairwise_count(spark):
    draw, first = random.Random(4), dt.date(2025, 1, 1)
    trips = []
    for i in range(400):
        start = first + dt.timedelta(days=draw.randint(0, 300))
        trips.append((i, draw.choice(["hot", "hot", "b", "c"]), start, start + dt.timedelta(days=draw.choice([0, 0, 3, 40]))))
    found = audits.overlap_counts(spark.createDataFrame(trips, "id int, who string, data_inicio date, data_fim date"))
    expected = {i: sum(i != j and who == other and start <= stop and begin <= end for j, other, begin, stop in trips) for i, who, start, end in trips}
    assert {r.id: r.viagens_sobrepostas for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("<=" not in line for line in plan.splitlines() if "Join" in line)  # no trip meets another


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_raw(spark, tmp_path_factory.mktemp("facts"), {"raw_viagem": TRIPS, "raw_pagamento": PAYMENTS, "raw_trecho": LEGS, "raw_passagem": TICKETS})


def test_trip_facts_add_up_to_silver(spark, folder, tmp_path):
    from spendtrail.plans.load import load_silver, shared_layer
    from spendtrail.sinks.tables import TableStore

    facts = gold.gold_trip_facts(spark, folder)
    store = TableStore(spark, str(tmp_path / "store"), "facts_test")
    load_silver(shared_layer(spark, folder), store)
    for column, table in (("qtd_trechos", "silver_trecho"), ("qtd_bilhetes", "silver_passagem"), ("qtd_pagamentos", "silver_pagamento")):
        assert facts.agg(F.sum(column)).first()[0] == store.read(table).count() > 0
    assert facts.count() == store.read("silver_viagem").count()
    assert facts.agg(F.sum("valor_total")).first() == store.read("silver_viagem").agg(F.sum("valor_total")).first()
    assert facts.agg(F.sum("valor_pago")).first() == store.read("silver_pagamento").agg(F.sum("valor")).first()
    assert sorted(map(tuple, gold.gold_trip_facts(spark, store).collect()), key=repr) == sorted(map(tuple, facts.collect()), key=repr)


def test_layers_follow_the_given_columns(spark, folder, tmp_path):
    from spendtrail.plans.load import fresh_layers

    changed = tmp_path / "changed"
    for table in ("raw_viagem", "raw_pagamento", "raw_trecho", "raw_passagem"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        if table == "raw_pagamento":
            df = df.withColumnRenamed("valor", "valor_pago").withColumn("moeda", F.lit(1))
        df.write.parquet(str(changed / f"{table}.parquet"))
    rows = [(r.coluna, r.tipo) for r in fresh_layers(spark, str(changed)).orderBy("posicao").collect() if r.tabela == "raw_pagamento"]
    assert rows[-2:] == [("valor_pago", "string"), ("moeda", "string")]
