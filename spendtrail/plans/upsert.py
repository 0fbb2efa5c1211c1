"""Merging a later re-export of trip records into the silver trip table.

Delta rows are typed and checked by the silver trip rules; an id repeated within
the delta is quarantined whole.  Each remaining delta row replaces the silver
trip with the same collated id, or is inserted when there is none; other trips
stay as they are.  The merge is an anti-join plus a union (no row-by-row
update), and re-applying the same delta yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.silver import KEY, TRIP_OUTPUT, SilverLayer, silver_trip_rows
from spendtrail.plans.quality import quarantine_rows
from spendtrail.plans.gold import GOLD_TABLE, payments_by_agency
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw, read_raw_table
from spendtrail.functions.text import collated_key

UPSERT_COLUMNS = ["id_viagem", "situacao", "nome_orgao_superior", "data_inicio", "data_fim", "destinos",
                  "valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos",
                  "valor_total", "duracao_dias"]


def merge_trips(current: DataFrame, delta_raw: DataFrame) -> DataFrame:
    """Silver trips (with ``_k``) after applying a raw trip re-export."""
    incoming = silver_trip_rows(delta_raw)
    kept = current.join(incoming.select(KEY), KEY, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def change_report(current: DataFrame, delta_raw: DataFrame) -> DataFrame:
    """Per replaced trip, the sorted names of silver columns whose value changes;
    inserted trips are listed with ``['inserted']``."""
    incoming = silver_trip_rows(delta_raw)
    compared = [c for c in TRIP_OUTPUT if c != "id_viagem"]
    old = current.select(KEY, *[F.col(c).alias(f"old:{c}") for c in TRIP_OUTPUT])
    joined = incoming.join(old, KEY, "left")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"`old:{c}`")), F.lit(c)) for c in sorted(compared)]))
    inserted = F.col("`old:id_viagem`").isNull()
    return joined.select(
        F.when(inserted, F.col("id_viagem")).otherwise(F.col("`old:id_viagem`")).alias("id_viagem"),
        F.when(inserted, F.array(F.lit("inserted"))).otherwise(diffs).alias("changed"))


def upsert_trips(spark: SparkSession, store: TableStore, delta_raw: DataFrame,
                 table: str = "silver_viagem") -> DataFrame:
    """Merge ``delta_raw`` into the published silver trip table in place.

    Delta rows that break a rule or repeat an id go to ``quarantine_delta``."""
    current = store.read(table).withColumn(KEY, collated_key("id_viagem"))
    with store.release() as write:
        write(quarantine_rows(SilverLayer({"raw_viagem": delta_raw}), ("raw_viagem",)), "quarantine_delta")
        return write(merge_trips(current, delta_raw).select(*TRIP_OUTPUT), table)


def _published_start(spark: SparkSession, folder: str, store: TableStore) -> None:
    trips = SilverLayer(read_raw(spark, folder, ("raw_viagem",))).trips.select(*TRIP_OUTPUT)
    store.write(trips, "silver_viagem")


def silver_trips_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver trips from ``raw_viagem``, merge ``raw_viagem_delta`` into
    them in place, and return the merged table."""
    store = TableStore(spark)
    _published_start(spark, folder, store)
    merged = upsert_trips(spark, store, read_raw_table(spark, folder, "raw_viagem_delta"))
    return merged.select(*UPSERT_COLUMNS)


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which silver columns the re-export changes, per replaced or inserted trip."""
    current = SilverLayer(read_raw(spark, folder, ("raw_viagem",))).trips
    return change_report(current, read_raw_table(spark, folder, "raw_viagem_delta"))


def gold_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Gold payer table over payments judged against the merged trip set."""
    raw = read_raw(spark, folder, ("raw_viagem", "raw_pagamento"))
    current = SilverLayer(raw).trips
    merged = merge_trips(current, read_raw_table(spark, folder, "raw_viagem_delta"))
    silver = SilverLayer(raw, trips=merged)
    return TableStore(spark).write(payments_by_agency(silver.payments), GOLD_TABLE)
