"""Legs per destination state, kept current while leg records stream in.

Legs are typed and checked row by row as in the silver load, and orphans are
dropped against the silver trip keys (a static table joined to the stream).
Leg numbers must be unique per trip, and a pair seen twice is quarantined whole,
even when its copies arrive in different files.  So legs are counted by trip, leg
number and state: a pair's only leg adds 1 to its state when it arrives, and a
second leg takes that back.  Legs without a number never clash.  A ledger keeps
the sums of all changes per (state key, spelling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendtrail.functions.text import collated_key
from spendtrail.operators.silver import KEY
from spendtrail.operators.validate import ROW_OK, typed_rows
from spendtrail.schemas import LEGS, raw_schema
from spendtrail.streaming.ledger import BEFORE, counts_sink, read_ledger

DELTA_SCHEMA = "uf_key string, uf string, delta long"


def numbered_legs(legs_raw: DataFrame, trip_keys: DataFrame) -> DataFrame:
    """Legs of known trips, to be counted by trip, leg number and state."""
    return typed_rows(legs_raw, LEGS).join(trip_keys, KEY, "left_semi").select(
        KEY, F.col("sequencia_trecho").cast("string").alias("number"), collated_key("destino_uf").alias("uf_key"),
        F.col("destino_uf").alias("uf"), F.lit(1).cast("long").alias("legs"), F.col(ROW_OK).cast("long").alias("valid"))


def state_changes(counts: DataFrame) -> DataFrame:
    """What a batch changes in the legs per state."""
    def shown(when):
        alone = F.sum("legs" + when).over(Window.partitionBy(KEY, "number")) == 1
        return F.when(F.col("number").isNull() | alone, F.col("valid" + when)).otherwise(0)
    return counts.select("uf_key", "uf", (shown("") - shown(BEFORE)).alias("delta")).filter("delta != 0")


def start_leg_counts(spark: SparkSession, landing: str, trip_keys: DataFrame, ledger: str, checkpoint: str,
                     max_files: int | None = None) -> StreamingQuery:
    """Process the leg files in ``landing`` (Parquet, raw leg layout) available now."""
    reader = spark.readStream.schema(raw_schema("raw_trecho"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    legs = numbered_legs(reader.parquet(landing), trip_keys)
    return (legs.writeStream.foreachBatch(counts_sink(ledger, DELTA_SCHEMA, checkpoint, KEY, state_changes))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def leg_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """Current legs per destination state from the ledger."""
    per_spelling = (read_ledger(spark, ledger, DELTA_SCHEMA).groupBy("uf_key", "uf")
                    .agg(F.sum("delta").alias("n")).filter(F.col("n") > 0))
    return (per_spelling.groupBy("uf_key").agg(F.min("uf").alias("destino_uf"),
                                               F.sum("n").cast("long").alias("qtd_trechos"))
            .select("destino_uf", "qtd_trechos"))
