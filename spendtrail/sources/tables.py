"""Reading raw tables already landed as Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendtrail.schemas import LOAD_TABLES, RAW_COLUMNS, TRIP_ID, raw_schema


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than task slots over all slots.

    Parsing and checking raw rows is CPU-bound; a small export stored as one
    file (one row group) would otherwise be parsed by a single task.  Inputs
    with at least as many splits as slots are returned unchanged, so large
    tables are never shuffled here.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        # Hash on the trip id: deterministic without the sort a round-robin
        # shuffle needs, and other columns can still be pruned below it.
        return df.repartition(slots, TRIP_ID)
    return df


def read_raw_table(spark: SparkSession, folder: str, table: str, spread: bool = False) -> DataFrame:
    """One raw table from ``{folder}/{table}.parquet``, columns in export order;
    with ``spread`` see ``spread_small_input``.  ``folder`` can also be a
    ``TableStore``, whose raw table is then read."""
    if not isinstance(folder, str):
        return folder.read(table).select(*RAW_COLUMNS[table])
    df = spark.read.schema(raw_schema(table)).parquet(f"{folder.rstrip('/')}/{table}.parquet")
    df = df.select(*RAW_COLUMNS[table])
    return spread_small_input(df) if spread else df


class RawTables(Mapping):
    """Raw tables of a folder, each read the first time it is asked for."""

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[str]):
        self.spark, self.folder, self.tables = spark, folder, tuple(tables)
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise KeyError(table)
        if table not in self._read:
            self._read[table] = read_raw_table(self.spark, self.folder, table)
        return self._read[table]

    def __iter__(self):
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


def read_raw(spark: SparkSession, folder: str, tables: Iterable[str] = LOAD_TABLES) -> Mapping[str, DataFrame]:
    """The raw layer as a mapping of table name to DataFrame (read lazily)."""
    return RawTables(spark, folder, tables)
