"""The payer aggregate kept current while trips and payments stream in.

Trip rows and payment rows are counted by collated trip id: trip rows, valid ones
among them, and the trip's valid payments summed per (paying agency, spelling).
A trip counts only while it has exactly one trip row and that one is valid, so a
payment may arrive before its trip, and a second trip row retracts everything the
trip had contributed.  Each micro-batch adds the signed changes of the trips it
has rows of (rows, non-null amounts, cents, trips) to a ledger, from which the
gold rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendtrail.functions.stats import exact_mean
from spendtrail.functions.text import collated_key
from spendtrail.operators.silver import KEY
from spendtrail.operators.validate import ROW_OK, typed_rows
from spendtrail.schemas import PAYMENTS, TRIPS, raw_schema
from spendtrail.streaming.ledger import BEFORE, counts_sink, read_ledger

DELTA_SCHEMA = "agency_key string, agency string, rows long, nonnull long, cents long, trips long"


def single_valid_trip(when: str = "") -> Column:
    """Whether a trip id has exactly one trip row, and that one is valid."""
    trip = Window.partitionBy(KEY)
    return (F.sum("trip_rows" + when).over(trip) == 1) & (F.sum("valid_trips" + when).over(trip) == 1)


def trip_counts(trips_raw: DataFrame) -> DataFrame:
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    return typed_rows(trips_raw, TRIPS).select(
        KEY, none.alias("agency_key"), none.alias("agency"), F.lit(1).cast("long").alias("trip_rows"),
        F.col(ROW_OK).cast("long").alias("valid_trips"), zero.alias("rows"), zero.alias("nonnull"), zero.alias("cents"))


def payment_counts(payments_raw: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return typed_rows(payments_raw, PAYMENTS).filter(ROW_OK).select(
        KEY, collated_key("nome_orgao_pagador").alias("agency_key"), F.col("nome_orgao_pagador").alias("agency"),
        zero.alias("trip_rows"), zero.alias("valid_trips"), F.lit(1).cast("long").alias("rows"),
        F.col("valor").isNotNull().cast("long").alias("nonnull"),
        F.coalesce((F.col("valor") * 100).cast("long"), zero).alias("cents"))


def payer_changes(counts: DataFrame) -> DataFrame:
    """What a batch changes in the payer aggregate."""
    sums, agency = ("rows", "nonnull", "cents"), Window.partitionBy(KEY, "agency_key")
    shown = counts
    for when in ("", BEFORE):
        first = F.min(F.when(F.col("rows" + when) > 0, F.col("agency"))).over(agency)  # an agency's trip counts once, with this spelling
        shown = shown.withColumns({"live" + when: single_valid_trip(when), "trips" + when: (F.col("agency") == first).cast("long")})
    value = lambda c, when: F.when(F.col("live" + when), F.coalesce(F.col(c + when), F.lit(0))).otherwise(0)
    return shown.filter(F.col("agency").isNotNull()).select(
        "agency_key", "agency", *[(value(c, "") - value(c, BEFORE)).cast("long").alias(c) for c in (*sums, "trips")])


def start_streaming_gold(spark: SparkSession, trips_landing: str, payments_landing: str, ledger: str,
                         checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Process the trip and payment files (Parquet, raw layouts) available now."""
    def read(table, path):
        reader = spark.readStream.schema(raw_schema(table))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)
    counts = trip_counts(read("raw_viagem", trips_landing)).unionByName(payment_counts(read("raw_pagamento", payments_landing)))
    return (counts.writeStream.foreachBatch(counts_sink(ledger, DELTA_SCHEMA, checkpoint, KEY, payer_changes))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def gold_from_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Current payer aggregate (gold columns and rules) from the ledger."""
    entries = read_ledger(spark, ledger, DELTA_SCHEMA)
    spellings = (entries.filter(F.col("agency").isNotNull()).groupBy("agency_key", "agency")
                 .agg(F.sum("rows").alias("n")).filter(F.col("n") > 0)
                 .groupBy("agency_key").agg(F.min("agency").alias("orgao_pagador")))
    totals = entries.groupBy("agency_key").agg(
        F.sum("rows").alias("qtd_pagamentos"), F.sum("nonnull").alias("__nn"),
        F.sum("cents").alias("__cents"), F.sum("trips").alias("qtd_viagens")).filter(F.col("qtd_pagamentos") > 0)
    total = F.when(F.col("__nn") > 0, (F.col("__cents").cast("decimal(38,0)") / 100).cast("decimal(20,2)"))
    joined = totals.join(spellings, "agency_key").withColumn("valor_total_pago", total)
    return joined.select(
        "orgao_pagador", F.col("qtd_viagens").cast("long"), F.col("qtd_pagamentos").cast("long"),
        "valor_total_pago", exact_mean("valor_total_pago", "__nn").alias("valor_medio_pagamento"))
