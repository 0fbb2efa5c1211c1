"""Continuous ingest of CSV export files landing in a folder per raw table.

Spark's file source notices new files and hands each to one task, which parses it
with the exports' own reader: a line break inside a quoted text stays as it was
written.  Rows are appended to the raw table's folder by the Parquet file sink.
The sink's commit log and the source's file log live in the checkpoint, so each
landed file is appended exactly once, also across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendtrail.schemas import RAW_COLUMNS, raw_schema
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.zipcsv import csv_batches, opened

FILES = "path string, modificationTime timestamp, length long, content binary"


def raw_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Rows of the raw table ``table`` from CSV files as they land in ``folder``."""
    names = RAW_COLUMNS[table]

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with opened(path) as raw:
                    yield from csv_batches(raw, names, f"file {path}")

    files = spark.readStream.format("binaryFile").schema(FILES)
    if max_files:
        files = files.option("maxFilesPerTrigger", max_files)
    return files.load(folder).select("path").mapInArrow(parsed, raw_schema(table))  # contents are not read here


def start_raw_ingest(spark: SparkSession, landing: str, table: str, store: TableStore, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Stream ``{landing}/{table}`` CSV files into raw table ``table``."""
    writer = (raw_stream(spark, f"{landing.rstrip('/')}/{table}", table, max_files)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{table}")
              .option("path", store.stream_path(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
