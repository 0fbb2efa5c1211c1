"""Leg analytics: where trips go, by which mode, and itinerary consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key
from spendtrail.operators.grouping import distinct_count, grouped, rows, total
from spendtrail.operators.keys import dense_index, top_k
from spendtrail.operators.silver import KEY, ORPHAN
from spendtrail.operators.validate import ROW_OK
from spendtrail.plans.common import layer


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return layer(spark, folder, "raw_trecho").legs


def mode_share_by_destination_state(spark: SparkSession, folder: str) -> DataFrame:
    """Legs per (destination state, mode) and the mode's share of the state's legs."""
    counts = grouped(_legs(spark, folder),
                     [("destino_uf", "destino_uf"), ("meio_transporte", "meio_transporte")],
                     [rows("qtd_trechos")])
    per_state = Window.partitionBy(collated_key("destino_uf"))
    return counts.withColumn(
        "participacao", F.col("qtd_trechos") / F.sum("qtd_trechos").over(per_state))


def leg_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-to-destination state flows: legs and per diems per state pair."""
    return grouped(_legs(spark, folder),
                   [("origem_uf", "origem_uf"), ("destino_uf", "destino_uf")],
                   [rows("qtd_trechos"), total("diarias", "numero_diarias", "decimal(20,2)")])


def per_diems_by_destination_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination state: legs, distinct trips and per diems spent there."""
    return grouped(_legs(spark, folder), [("destino_uf", "destino_uf")],
                   [rows("qtd_trechos"), distinct_count("qtd_viagens", KEY),
                    total("diarias", "numero_diarias", "decimal(20,2)")])


def destination_cities(legs: DataFrame) -> DataFrame:
    return grouped(legs, [("destino_uf", "destino_uf"), ("destino_cidade", "destino_cidade")],
                   [rows("qtd_trechos")])


def top_destination_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The destination cities reached by the most legs."""
    return top_k(destination_cities(_legs(spark, folder)), "qtd_trechos", k,
                 ["destino_uf", "destino_cidade"])


def foreign_legs_by_country(spark: SparkSession, folder: str, home: str = "Brasil") -> DataFrame:
    """Legs abroad per destination country (a column the silver legs drop)."""
    checked = layer(spark, folder, "raw_trecho").child_checked("raw_trecho", keep_raw=True)
    kept = checked.filter(~F.col(ORPHAN) & F.col(ROW_OK))
    country = F.col("`raw:destino_pais`")
    abroad = kept.withColumn("__pais", collated_key(country)).filter(
        (F.col("__pais") != collated_key(F.lit(home))) & (F.col("__pais") != ""))
    return grouped(abroad, [("destino_pais", country)],
                   [rows("qtd_trechos"), distinct_count("qtd_viagens", KEY)])


def leg_continuity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive legs of a trip where the next does not leave from the city the
    previous one reached (legs with a leg number, paired by the next larger one).

    Legs are numbered 1..n in (trip, leg number) order by the distributed dense
    index, so a leg's successor is the leg with the next index and the same trip:
    an equi-join, with no window over a trip's legs, however many legs a trip has.
    """
    legs = _legs(spark, folder).filter(F.col("sequencia_trecho").isNotNull())
    numbered = dense_index(legs.select(KEY, "id_viagem", "sequencia_trecho", "origem_cidade", "destino_cidade"),
                           [F.col(KEY), F.col("sequencia_trecho")], "__i")
    following = numbered.select(KEY, (F.col("__i") - 1).alias("__i"),
                                F.col("sequencia_trecho").alias("sequencia_seguinte"),
                                F.col("origem_cidade").alias("origem_seguinte"))
    pairs = numbered.join(following, [KEY, "__i"]).select(
        KEY, F.col("sequencia_trecho").alias("sequencia_anterior"), "sequencia_seguinte",
        F.col("destino_cidade").alias("destino_anterior"), "origem_seguinte")
    gaps = pairs.filter(collated_key("destino_anterior") != collated_key("origem_seguinte"))
    # Smallest spelling of each trip id: distinct spellings first (hash aggregate), then the minimum.
    names = (legs.select(KEY, "id_viagem").distinct().groupBy(KEY)
             .agg(F.min("id_viagem").alias("id_viagem")))
    return gaps.join(names, KEY).select("id_viagem", "sequencia_anterior", "sequencia_seguinte",
                                        "destino_anterior", "origem_seguinte")


def leg_dates_outside_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Legs that leave before their trip starts, arrive after it ends, or arrive
    before they leave; one row per (leg, issue)."""
    silver = layer(spark, folder, "raw_trecho")
    legs = silver.keyed("raw_trecho")
    trips = silver.trips.select(KEY, "data_inicio", "data_fim")
    joined = legs.join(trips, KEY, "inner")
    issues = F.array_compact(F.array(
        F.when(F.col("origem_data") < F.col("data_inicio"), F.lit("before_start")),
        F.when(F.col("destino_data") > F.col("data_fim"), F.lit("after_end")),
        F.when(F.col("destino_data") < F.col("origem_data"), F.lit("arrives_before_departure")),
    ))
    return joined.select("id_trecho", "id_viagem", F.explode(issues).alias("issue"))


def leg_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of trips per leg count, trips without legs included."""
    silver = layer(spark, folder, "raw_trecho")
    per_trip = silver.legs.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n"))
    counts = silver.trips.select(KEY).join(per_trip, KEY, "left").select(
        F.coalesce("__n", F.lit(0)).cast("long").alias("n_trechos"))
    return counts.groupBy("n_trechos").agg(F.count(F.lit(1)).alias("qtd_viagens"))


def itinerary_order(legs: DataFrame) -> DataFrame:
    """Infer each leg's position in its trip's itinerary.

    Legs of a trip are ordered by departure date; on the same date a leg that
    leaves from a city where no leg of the trip arrives (the start of a chain)
    comes first, then arrival date, the given leg number and the leg key.  The
    position is computed with the distributed dense index (range partitioning
    splits even a very long trip over many tasks) minus the index of the trip's
    first leg; the previous leg is found by an equi-join on (trip, position - 1).
    """
    city = collated_key("destino_cidade")
    arrivals = legs.select(KEY, city.alias("__city")).distinct().withColumn("__arrived", F.lit(True))
    hinted = legs.join(arrivals, (legs[KEY] == arrivals[KEY]) & (collated_key(legs["origem_cidade"]) ==
                                                                 arrivals["__city"]), "left") \
        .select(legs["*"], F.coalesce(arrivals["__arrived"], F.lit(False)).alias("__continues"))
    order = [F.col(KEY), F.col("origem_data").asc_nulls_last(), F.col("__continues"),
             F.col("destino_data").asc_nulls_last(), F.col("sequencia_trecho").asc_nulls_last(), F.col("id_trecho")]
    indexed = dense_index(hinted, order, "__i")
    firsts = indexed.groupBy(KEY).agg(F.min("__i").alias("__first"))
    placed = indexed.join(firsts, KEY).withColumn("posicao_inferida", (F.col("__i") - F.col("__first") + 1).cast("int"))
    previous = placed.select(KEY, (F.col("posicao_inferida") + 1).alias("posicao_inferida"),
                             F.col("destino_cidade").alias("destino_anterior"))
    joined = placed.join(previous, [KEY, "posicao_inferida"], "left")
    return joined.select(
        "id_trecho", "id_viagem", "sequencia_trecho", "posicao_inferida", "origem_data", "origem_cidade",
        "destino_cidade", "destino_anterior",
        (collated_key("destino_anterior") == collated_key("origem_cidade")).alias("encadeado"))


def itinerary_order_without_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Legs without a leg number, placed in their trip's itinerary by chaining
    cities and dates: inferred position, the previous leg's arrival city and
    whether this leg leaves from it."""
    silver = layer(spark, folder, "raw_trecho")
    ordered = itinerary_order(silver.keyed("raw_trecho"))
    return ordered.filter(F.col("sequencia_trecho").isNull()).drop("sequencia_trecho")
