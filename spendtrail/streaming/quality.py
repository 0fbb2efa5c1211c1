"""Running violation counts per (table, rule) while raw export files arrive.

The counts of a trip id depend on rows of all four tables: child rows are
checked only while their trip exists in silver (exactly one valid trip row),
otherwise they count as orphans, and a second trip row turns every row of that
id into a repeat.  So rows of all tables are counted by collated trip id, table
and rule (legs also by number), and each micro-batch adds to a ledger how the
contributions of its trips to every (table, rule) count change.  Arrival order
and file split do not matter: a contribution is a function of the rows seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendtrail.operators.silver import KEY
from spendtrail.operators.validate import ROW_OK, rule_flag, rules_of, typed_rows
from spendtrail.schemas import LOAD_TABLES, SPECS, raw_schema
from spendtrail.streaming.ledger import BEFORE, counts_sink, read_ledger

DELTA_SCHEMA = "table string, rule string, delta long"
TRIPS_TABLE = "raw_viagem"
VALID = "valid"  # counts trip rows that break no rule of their own


def rule_hits(table: str, raw: DataFrame) -> DataFrame:
    """Every row under each rule that it breaks, or may break together with others
    of its trip: each trip row could repeat an id, each child row be an orphan and
    each leg repeat a number."""
    spec = SPECS[table]
    typed, no_number = typed_rows(raw, spec), F.lit(None).cast("string")
    hit = lambda rule, number=no_number: F.struct(F.lit(rule).alias("rule"), number.alias("number"))
    hits = [F.when(F.col(rule_flag(r)), hit(r)) for r in rules_of(spec)]
    if table == TRIPS_TABLE:
        hits += [hit("repeated_id"), F.when(F.col(ROW_OK), hit(VALID))]
    else:
        hits.append(hit("orphan"))
    if table == "raw_trecho":
        number = F.col("sequencia_trecho")
        hits.append(F.when(number.isNotNull(), hit("repeated_sequence", number.cast("string"))))
    return typed.select(KEY, F.lit(table).alias("table"), F.inline(F.array_compact(F.array(*hits)))).withColumn("n", F.lit(1).cast("long"))


def rule_changes(counts: DataFrame) -> DataFrame:
    """What a batch changes in the violation counts."""
    table, rule, trip = F.col("table"), F.col("rule"), Window.partitionBy(KEY)

    def shown(when):
        n = F.col("n" + when)
        trips = lambda name: F.sum(F.when((table == TRIPS_TABLE) & (rule == name), n)).over(trip)
        in_silver = F.coalesce((trips("repeated_id") == 1) & (trips(VALID) == 1), F.lit(False))
        counted = (F.when(rule == VALID, False).when(rule == "repeated_id", n > 1).when(table == TRIPS_TABLE, True)
                   .when(rule == "orphan", ~in_silver).when(rule == "repeated_sequence", in_silver & (n > 1)).otherwise(in_silver))
        return F.when(counted, n).otherwise(0)
    return counts.select("table", "rule", (shown("") - shown(BEFORE)).alias("delta")).filter("delta != 0")


def start_quality_monitor(spark: SparkSession, landing: str, ledger: str, checkpoint: str,
                          max_files: int | None = None) -> StreamingQuery:
    """Process the raw files available now under ``{landing}/{table}`` (Parquet)."""
    streams = {}
    for table in LOAD_TABLES:
        reader = spark.readStream.schema(raw_schema(table))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        streams[table] = reader.parquet(f"{landing.rstrip('/')}/{table}")
    hits = reduce(DataFrame.unionByName, [rule_hits(table, raw) for table, raw in streams.items()])
    return (hits.writeStream.foreachBatch(counts_sink(ledger, DELTA_SCHEMA, checkpoint, KEY, rule_changes))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quality_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """Current violation rows per (table, rule)."""
    return (read_ledger(spark, ledger, DELTA_SCHEMA).groupBy("table", "rule").agg(F.sum("delta").cast("long").alias("rows"))
            .filter(F.col("rows") > 0))
