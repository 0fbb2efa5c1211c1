"""A distributed scan of one CSV member inside many zip archives.

Spark cannot split or decompress a zip member, so this is a Python data source
(``spark.read.format("zipcsv")``) with one input partition per archive: each
task opens its archive, streams the named member through Arrow's CSV parser
and yields record batches, never extracting files or holding a member in
memory.  Columns bind by position to the raw schema; a missing member, a
damaged archive or a line with another field count fails the job with a message
naming the archive and member.

Archives are listed through Spark's file listing (``binaryFile`` with only the
``path`` column, so no content is read) and opened through ``pyarrow.fs``: local
and mounted paths, S3, Google Cloud Storage and HDFS.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spendtrail.schemas import RAW_COLUMNS

BATCH_ROWS = 8192
READ_BYTES = 4 << 20


def opened(path: str):
    """A file on any storage, read in blocks of ``READ_BYTES``."""
    import io
    from urllib.parse import quote

    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:  # a plain path
        files, path = fs.LocalFileSystem(), path
    elif scheme == "file":
        files, path = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        files, path = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest)}")
    return io.BufferedReader(files.open_input_file(path), READ_BYTES)


class Unclosed:
    """An open file that whoever reads it cannot close."""

    closed = False

    def __init__(self, file):
        self.read = file.read

    def close(self):
        pass


def csv_batches(raw, names: Sequence[str], where: str):
    """Rows of an open CSV file as Arrow batches; ``where`` names it in errors.

    Arrow parses the file in blocks.  From a block on that it does not take, for
    instance as a text is longer than the block or a line has another number of
    fields, rows are parsed one by one."""
    import pyarrow as pa
    from pyarrow import csv

    done = 0
    try:
        batches = csv.open_csv(
            Unclosed(raw), csv.ReadOptions(use_threads=False, block_size=READ_BYTES, column_names=list(names), skip_rows_after_names=1, encoding="iso-8859-1"),
            csv.ParseOptions(delimiter=";", newlines_in_values=True), csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())))
        for batch in batches:
            yield batch
            done += batch.num_rows
    except pa.ArrowInvalid:
        raw.seek(0)
        yield from row_batches(raw, names, where, done)


def row_batches(raw, names: Sequence[str], where: str, skip: int):
    """Rows of an open CSV file, parsed one by one, without the first ``skip``."""
    import csv
    import io
    import sys

    import pyarrow as pa

    csv.field_size_limit(sys.maxsize)  # a text may be longer than the parser's default limit

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(len(names))], names=list(names))

    rows = csv.reader(io.TextIOWrapper(raw, encoding="iso-8859-1", newline=""), delimiter=";", quotechar='"', doublequote=True)
    next(rows, None)  # header: names are ignored, columns bind by position
    pending = []
    for row in rows:
        if not row:
            continue
        if len(row) != len(names):
            raise ValueError(f"{where}: line {rows.line_num} has {len(row)} fields, expected {len(names)}")
        if skip:
            skip -= 1
            continue
        pending.append(row)
        if len(pending) >= BATCH_ROWS:
            yield batch(pending)
            pending = []
    if pending:
        yield batch(pending)


class ZipMemberReader(DataSourceReader):
    def __init__(self, options: dict, columns: list[str]):
        self.archives = json.loads(options["archives"])
        self.member = options["member"]
        self.columns = columns

    def partitions(self):
        return [InputPartition(path) for path in self.archives]

    def read(self, partition):
        import csv
        import zipfile
        import zlib

        archive, member = partition.value, self.member
        where = f"archive {archive}: member {member}" if member else f"file {archive}"
        try:
            if not member:  # a plain CSV file
                with opened(archive) as raw:
                    yield from csv_batches(raw, self.columns, where)
                return
            with opened(archive) as packed, zipfile.ZipFile(packed) as zf:
                try:
                    info = zf.getinfo(member)
                except KeyError:
                    raise ValueError(f"{where} is missing") from None
                with zf.open(info) as raw:
                    yield from csv_batches(raw, self.columns, where)
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, csv.Error) as err:
            raise ValueError(f"{where} cannot be read: {err}") from err


class ZipCsvDataSource(DataSource):
    """``format("zipcsv")``: options ``archives`` (JSON list), ``member`` and ``table``."""

    @classmethod
    def name(cls) -> str:
        return "zipcsv"

    def schema(self):
        return ", ".join(f"{c} string" for c in RAW_COLUMNS[self.options["table"]])

    def reader(self, schema):
        return ZipMemberReader(self.options, [f.name for f in schema.fields])


# Executors run the reader without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_plain_csv(spark: SparkSession, files: Sequence[str], table: str) -> DataFrame:
    """All-text raw table from plain CSV files parsed by the same reader, one task
    per file; line breaks inside quoted fields are kept byte for byte."""
    spark.dataSource.register(ZipCsvDataSource)
    return (spark.read.format("zipcsv").option("archives", json.dumps(list(files)))
            .option("member", "").option("table", table).load())


def list_archives(spark: SparkSession, location: str, pattern: str = "*.zip") -> list[str]:
    """Archive paths under ``location`` (listed by Spark, content not read)."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").load(location).select("path"))
    return sorted(r.path for r in listed.collect())


def read_zip_member(spark: SparkSession, archives: Sequence[str], member: str, table: str) -> DataFrame:
    """All-text raw table ``table`` from member ``member`` of every archive."""
    spark.dataSource.register(ZipCsvDataSource)
    return (spark.read.format("zipcsv").option("archives", json.dumps(list(archives)))
            .option("member", member).option("table", table).load())
