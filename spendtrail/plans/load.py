"""The transform stage: raw tables to published silver tables.

The four silver tables, the quarantine and the load report are published in one
release: all of them change together, or none does.

Two modes:

* ``quarantine`` (default): rows that break a rule go to the quarantine table
  with their rule names and the full raw row; the rest is published;
* ``strict``: any violation fails the load with :class:`SilverLoadError`, which
  carries the violations per (table, rule); nothing is published.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendtrail.operators.silver import ORPHAN, SilverLayer
from spendtrail.operators.validate import ROW_OK
from spendtrail.plans.common import layer
from spendtrail.plans.quality import quarantine_rows, rule_counts
from spendtrail.schemas import LOAD_TABLES, SPECS, raw_schema
from spendtrail.session import warehouse_path
from spendtrail.sinks.tables import TableStore

SILVER_TABLES = {t: SPECS[t].table for t in LOAD_TABLES}


class SilverLoadError(RuntimeError):
    """A strict load found violations; ``violations`` lists rows per (table, rule)."""

    def __init__(self, violations: DataFrame, summary: str):
        super().__init__(f"silver load rejected: {summary}")
        self.violations = violations


def load_counts(silver: SilverLayer, written: Mapping[str, DataFrame]) -> DataFrame:
    """Per written silver table: raw rows, orphans dropped, rows quarantined, rows written."""
    parts = []
    for raw_table, name in SILVER_TABLES.items():
        if name not in written:
            continue
        if raw_table == "raw_viagem":
            checked = silver.trips_checked()
            orphan = F.lit(0)
        else:
            checked = silver.child_checked(raw_table)
            orphan = F.count(F.when(F.col(ORPHAN), F.lit(1)))
            checked = checked.withColumn(ROW_OK, F.col(ROW_OK) | F.col(ORPHAN))
        counts = checked.agg(F.count(F.lit(1)).alias("raw_rows"), orphan.cast("long").alias("orphans"),
                             F.count(F.when(~F.col(ROW_OK), F.lit(1))).alias("quarantined"))
        parts.append(counts.select(F.lit(name).alias("table"), "raw_rows", "orphans", "quarantined",
                                   F.lit(written[name].count()).cast("long").alias("written")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_silver(silver: SilverLayer, write: Callable[[DataFrame, str], DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the silver tables, the quarantine and the load report to a release;
    returns the stored tables and report."""
    written = {name: write(silver.table(name), name) for name in SILVER_TABLES.values()}
    write(quarantine_rows(silver), "quarantine")
    return written, write(load_counts(silver, written), "audit_silver_load")


def load_silver(silver: SilverLayer, store: TableStore, mode: str = "quarantine") -> DataFrame:
    """Validate and publish the silver layer; returns the per-table load report."""
    if mode == "strict":
        violations = rule_counts(silver, orphans=False).checkpoint(eager=True)
        found = violations.agg(F.sum("rows")).first()[0]
        if found:
            raise SilverLoadError(violations, f"{found} rule violations")
    elif mode != "quarantine":
        raise ValueError(f"unknown load mode {mode!r}")
    with store.release() as write:
        return write_silver(silver, write)[1]


def shared_layer(spark: SparkSession, folder: str) -> SilverLayer:
    """A silver layer whose checked frames are computed once and reused."""
    return SilverLayer(layer(spark, folder).raw, reuse=True)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and publish all four silver tables; report kept, dropped
    and quarantined rows per table."""
    return load_silver(shared_layer(spark, folder), TableStore(spark))


def silver_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load: publish only when no raw row breaks a rule; otherwise publish
    nothing and return the violations per (table, rule)."""
    try:
        load_silver(shared_layer(spark, folder), TableStore(spark), mode="strict")
    except SilverLoadError as err:
        return err.violations
    return spark.createDataFrame([], "table string, rule string, rows bigint")


def _load_table(spark: SparkSession, folder: str, raw_table: str) -> DataFrame:
    """Build and publish the silver table of one raw table.

    Writes the table, its quarantined rows with the rules they break
    (``quarantine_<table>``) and its counts, dropped orphans among them
    (``audit_load_<table>``); returns the stored table."""
    name, store = SILVER_TABLES[raw_table], TableStore(spark)
    silver = SilverLayer(layer(spark, folder, raw_table).raw, reuse=True)
    with store.release() as write:
        table = write(silver.table(name), name)
        write(quarantine_rows(silver, (raw_table,)), f"quarantine_{name}")
        write(load_counts(silver, {name: table}), f"audit_load_{name}")
        return table


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips: typed, validated, with total cost and duration."""
    return _load_table(spark, folder, "raw_viagem")


def silver_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickets: orphans dropped, fare, fee and issue date parsed, keyed 1..n."""
    return _load_table(spark, folder, "raw_passagem")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Silver payments: orphans dropped, amount parsed, keyed 1..n."""
    return _load_table(spark, folder, "raw_pagamento")


def silver_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Silver legs: orphans dropped, leg number, dates and per diems parsed, keyed 1..n."""
    return _load_table(spark, folder, "raw_trecho")


def silver_schema(raw_table: str) -> StructType:
    """Columns and types of a silver table, its key first."""
    types = {"text": "string", "amount": "decimal(10,2)", "date": "date", "sequence": "int"}
    spec = SPECS[raw_table]
    columns = [f"{f.name} {types[f.kind]}" for f in spec.fields]
    columns = [f"{spec.surrogate_key} bigint", *columns] if spec.surrogate_key else [*columns, "valor_total decimal(12,2)", "duracao_dias int"]
    return StructType.fromDDL(", ".join(columns))


def create_layers(spark: SparkSession, store: TableStore, reset: bool = False, raw: Mapping[str, StructType] | None = None) -> DataFrame:
    """Create the raw and silver tables of a store as empty, typed tables.

    ``raw`` gives each raw table's layout, by default that of the exports; its
    columns are kept as text, whatever their type.  Existing tables are kept unless
    ``reset`` is set, which replaces them with empty ones.  Returns the catalog
    listing of the store's database."""
    raw = raw or {table: raw_schema(table) for table in LOAD_TABLES}
    layouts = {name: StructType([StructField(f.name, StringType()) for f in schema]) for name, schema in raw.items()}
    layouts.update({SILVER_TABLES[name]: silver_schema(name) for name in raw})
    with store.release() as write:
        for name, schema in layouts.items():
            if reset or not store.has(name):
                write(spark.createDataFrame([], schema), name)
    return spark.sql(f"SHOW TABLES IN `{store.database}`")


def fresh_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the database ``viagens_setup``, which is this job's own, afresh and describe it.

    The database and all its tables are dropped, then the raw tables (columns as
    the files in ``folder`` have them) and the silver tables are created, empty and
    typed.  Returns one row per table and column, as the catalog has them, with the
    table's number of rows."""
    database = "viagens_setup"
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    store = TableStore(spark, warehouse_path(spark, "viagens_setup_tables"), database)  # dropping the database leaves these files
    given = {table: spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema for table in LOAD_TABLES}
    create_layers(spark, store, reset=True, raw=given)
    described = []
    for table in [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]:
        df = spark.table(store.qualified(table))
        columns = F.array(*[F.struct(F.lit(i).alias("posicao"), F.lit(f.name).alias("coluna"), F.lit(f.dataType.simpleString()).alias("tipo"))
                            for i, f in enumerate(df.schema.fields, 1)])
        rows = df.agg(F.count(F.lit(1)).alias("linhas"))
        described.append(rows.select(F.lit(table).alias("tabela"), F.inline(columns), "linhas"))
    return reduce(DataFrame.unionByName, described)


def check_published_silver(store: TableStore) -> DataFrame:
    """Declared constraints of the published silver tables, as violation rows."""
    from spendtrail.operators.checks import check_silver_layer
    return check_silver_layer({name: store.read(name) for name in SILVER_TABLES.values()})
