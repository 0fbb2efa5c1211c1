"""Reading the publisher's CSV exports into all-text raw tables.

The exports are ';'-separated, ISO-8859-1 encoded, with one header line whose
names are ignored: columns bind by position to the raw schema.  Fields may be
quoted (doubled quotes escape a quote) and may hold ';' and line breaks.  Every
field stays text exactly as written; an empty field is ''.  A line with another
number of fields fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendtrail.schemas import raw_schema
from spendtrail.sources.zipcsv import list_archives, read_plain_csv

# Spark's own reader, for files it may split.
LINE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def read_export_csv(spark: SparkSession, paths: str | Sequence[str], table: str, one_line_rows: bool = False) -> DataFrame:
    """All-text raw table ``table`` from CSV export files, bound by position.

    ``paths`` are files, folders or glob patterns.  Each file is read by one task,
    since a line break can be part of a text.  For exports known to hold none,
    ``one_line_rows`` lets Spark split large files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if one_line_rows:
        return spark.read.options(**LINE_OPTIONS).schema(raw_schema(table)).csv(paths).fillna("")
    return read_plain_csv(spark, [file for path in paths for file in list_archives(spark, path, "*")], table)


def raw_csv_read(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Trip records from plain CSV exports (the trip layout), every field as written."""
    return read_export_csv(spark, paths, "raw_viagem")
