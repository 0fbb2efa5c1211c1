"""Physical plans stay JVM-side and never funnel table data into one partition."""

import inspect

import pytest

from spendtrail.plans import approx, audits, gold, legs, load, payments, quality, questions, tickets, trips, upsert

MODULES = [audits, gold, questions, load, trips, payments, legs, tickets, quality, approx, upsert]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Queries that publish tables or stage data run jobs while they are built; their
# returned frames read stored results, so their plans say little.
WRITES = {"gold_payments_by_agency", "gold_view", "silver_build", "silver_load_strict", "data_quality_summary",
          "quarantined_rows", "silver_trips_upsert", "gold_after_upsert", "silver_trips", "silver_tickets",
          "silver_payments", "silver_legs", "fresh_layers", "gold_trip_facts"}


def reports():
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and \
                        fn.__annotations__.get("return") == "DataFrame":
                    out[name] = fn
    return out


REPORTS = reports()


@pytest.mark.parametrize("name", sorted(set(REPORTS) - WRITES))
def test_plan_shape(spark, data_root, name):
    df = REPORTS[name](spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Allowed only for global aggregates: one partial row per task.
            assert "Aggregate" in lines[i + 1] and "partial_" in lines[i + 1], plan


def test_child_rows_are_joined_before_they_are_parsed(spark, data_root):
    from spendtrail.plans.common import layer
    plan = layer(spark, str(data_root / "sf0.001")).child_checked("raw_pagamento", keep_raw=True)._jdf.queryExecution().optimizedPlan().toString()
    assert "_bad__" in plan and "_bad__" not in plan[plan.index("Join LeftOuter"):]


def test_distinct_values_are_dealt_out_before_they_are_counted(spark):
    from spendtrail.operators.grouping import distinct_count, grouped
    rows = spark.createDataFrame([("A", "1"), ("a", "1"), ("A", "2")], "name string, trip string")
    counted = grouped(rows, [("name", "name")], [distinct_count("trips", "trip")])
    assert "RebalancePartitions" in counted._jdf.queryExecution().optimizedPlan().toString()
    assert list(map(tuple, counted.collect())) == [("A", 2)]
