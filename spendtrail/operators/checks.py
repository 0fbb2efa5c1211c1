"""Constraint checks on any table, as data-quality jobs.

Parquet tables enforce no keys or checks, so each constraint of the silver
layout is a job that returns its violations as rows (table, rule, key): an
empty result means the constraint holds.  They run on published tables (or any
DataFrame), complementing the row checks the load applies while building them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key, text_length
from spendtrail.schemas import LEGS, PAYMENTS, TICKETS, TRIPS, SilverSpec

VIOLATION_COLUMNS = ["table", "rule", "key"]


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols])


def _violations(rows: DataFrame, table: str, rule: str, cols: Sequence[str]) -> DataFrame:
    return rows.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), _key_text(cols).alias("key"))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols`` ('' passes)."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return _violations(df.filter(bad), table, "not_null", cols)


def check_primary_key(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Key values (collated) held by more than one row, plus null keys."""
    keyed = df.select(*[collated_key(c).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c)
                        for c in cols])
    repeated = keyed.groupBy(*cols).count().filter(F.col("count") > 1)
    return _violations(repeated, table, "primary_key", cols).unionByName(check_not_null(df, table, cols))


def check_unique(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Non-null key combinations held by more than one row (nulls never clash)."""
    keyed = df.dropna(subset=list(cols)).select(
        *[collated_key(c).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in cols])
    repeated = keyed.groupBy(*cols).count().filter(F.col("count") > 1)
    return _violations(repeated, table, "unique", cols)


def check_non_negative(df: DataFrame, table: str, cols: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is below zero (null passes)."""
    bad = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])
    return _violations(df.filter(bad), table, "non_negative", key)


def check_foreign_key(child: DataFrame, parent: DataFrame, table: str, col: str, parent_col: str) -> DataFrame:
    """Child rows whose ``col`` (collated) matches no parent row."""
    parents = parent.select(collated_key(parent_col).alias("__k")).distinct()
    orphans = child.withColumn("__k", collated_key(col)).join(parents, "__k", "left_anti")
    return _violations(orphans, table, "foreign_key", [col])


def check_domain(df: DataFrame, spec: SilverSpec, key: Sequence[str]) -> DataFrame:
    """Rows with a text longer (trailing blanks aside) than its declared width."""
    widths = [(f.name, f.width) for f in spec.fields if f.width and f.name in df.columns]
    bad = reduce(lambda a, b: a | b, [F.coalesce(text_length(c) > w, F.lit(False)) for c, w in widths])
    return _violations(df.filter(bad), spec.table, "width", key)


def check_silver_layer(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared constraint of the four silver tables, as violation rows."""
    trips, tickets = tables[TRIPS.table], tables[TICKETS.table]
    payments, legs = tables[PAYMENTS.table], tables[LEGS.table]
    parts = [
        check_primary_key(trips, TRIPS.table, ["id_viagem"]),
        check_not_null(trips, TRIPS.table, ["nome_orgao_superior"]),
        check_non_negative(trips, TRIPS.table, ["valor_diarias"], ["id_viagem"]),
        check_domain(trips, TRIPS, ["id_viagem"]),
    ]
    for spec, df in ((TICKETS, tickets), (PAYMENTS, payments), (LEGS, legs)):
        key = [spec.surrogate_key]
        parts += [check_primary_key(df, spec.table, key),
                  check_not_null(df, spec.table, ["id_viagem"]),
                  check_foreign_key(df, trips, spec.table, "id_viagem", "id_viagem"),
                  check_domain(df, spec, key)]
    parts += [check_non_negative(tickets, TICKETS.table, ["valor_passagem", "taxa_servico"], ["id_passagem"]),
              check_not_null(payments, PAYMENTS.table, ["tipo_pagamento"]),
              check_non_negative(payments, PAYMENTS.table, ["valor"], ["id_pagamento"]),
              check_non_negative(legs, LEGS.table, ["numero_diarias"], ["id_trecho"]),
              check_unique(legs, LEGS.table, ["id_viagem", "sequencia_trecho"])]
    return reduce(lambda a, b: a.unionByName(b), parts)
