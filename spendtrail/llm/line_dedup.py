"""Dropping lines that many documents share, with an index that can be undone.

The index has two parts.  A reference-count table holds, for every line, the
number of documents that have it; it is exact, and documents can be added to
and removed from it.  The lines that reach the threshold are also kept in
cuckoo filters, one per shard of the hash range: small tables of fingerprints
that answer "surely not frequent" and, unlike a Bloom filter, allow deletion.

A document's lines are tried against the filters first; only those that pass
are looked up in the exact table.  Filters are broadcast up to
``MAX_FILTER_BYTES``; lines of shards beyond that go straight to the table.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty

MIN_DOCUMENTS = 10
SHARD_LINES = 50_000
MAX_FILTER_BYTES = 64 << 20


class CuckooFilter:
    """A set of 64-bit hashes kept as 16-bit fingerprints, four to a bucket.

    Holds ``SHARD_LINES`` entries with room to spare.  May claim to have a hash
    it was never given (about once in 8,000), never the reverse.
    """

    BUCKETS, SLOTS, MAX_MOVES = 1 << 14, 4, 500

    def __init__(self, slots: bytes | None = None):
        self.slots = np.zeros((self.BUCKETS, self.SLOTS), np.uint16) if slots is None else np.frombuffer(slots, np.uint16).reshape(-1, self.SLOTS).copy()

    @classmethod
    def _places(cls, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each hash's fingerprint (never 0) and its two buckets."""
        hashes = hashes.view(np.uint64)
        marks = (hashes >> np.uint64(20)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(cls.BUCKETS - 1)).astype(np.int64)
        return marks, first, first ^ cls._step(marks)

    @classmethod
    def _step(cls, marks):
        return (marks.astype(np.int64) * 0x5BD1E995 >> 7) & (cls.BUCKETS - 1)

    def add(self, hashes: np.ndarray) -> None:
        for mark, *buckets in zip(*self._places(hashes)):
            bucket = next((b for b in buckets if (self.slots[b] == 0).any()), buckets[0])
            for _ in range(self.MAX_MOVES):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
                slot = random.randrange(self.SLOTS)
                mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
                bucket ^= self._step(mark)
            else:
                raise OverflowError("cuckoo filter is full")

    def remove(self, hashes: np.ndarray) -> None:
        for mark, *buckets in zip(*self._places(hashes)):
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break

    def has(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(1)


@dataclass(frozen=True)
class LineIndex:
    """``counts``: ``line``, ``n`` documents.  ``filters``: ``shard``, ``slots``
    of the lines in at least ``min_documents`` of them; 2**``shard_bits`` shards."""

    counts: DataFrame
    filters: DataFrame
    shard_bits: int
    min_documents: int


def line_hashes(text: str) -> list[int]:
    """Signed hashes of a text's lines, A-Z lower-cased and blanks stripped; 0 for blank lines."""
    keys = (line.strip() for line in text.encode().lower().split(b"\n"))
    return [(xxh3_64_intdigest(key) or 1) - (1 << 63) if key else 0 for key in keys]


def _counted(documents: DataFrame) -> DataFrame:
    """``line``, ``n``: how many documents have each line."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = chain.from_iterable(set(line_hashes(t.as_py())) for t in batch.column("text"))
            line, n = np.unique(np.fromiter(lines, np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"line": pa.array(line[line != 0]), "n": pa.array(n[line != 0])})

    return documents.select(text_or_empty().alias("text")).mapInArrow(counted, "line: bigint, n: bigint").groupBy("line").agg(F.sum("n").alias("n"))


def _refiltered(changes: DataFrame, filters: DataFrame | None, shard_bits: int) -> DataFrame:
    """Filters after adding (``enters``) or removing the lines in ``changes``."""
    shard = F.when(F.lit(shard_bits == 0), F.lit(0).cast("long")).otherwise(F.shiftrightunsigned("line", max(1, 64 - shard_bits)))
    changes = changes.select(shard.alias("shard"), "line", "enters")

    def changed(key, lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(old["slots"].iloc[0] if len(old) else None)
        kept.remove(lines.loc[~lines["enters"], "line"].to_numpy(np.int64))
        kept.add(lines.loc[lines["enters"], "line"].to_numpy(np.int64))
        return pd.DataFrame({"shard": [key[0]], "slots": [kept.slots.tobytes()]})

    if filters is None:
        filters = changes.sparkSession.createDataFrame([], "shard: bigint, slots: binary")
    return changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(changed, "shard: bigint, slots: binary")


def _updated(index: LineIndex | None, documents: DataFrame, sign: int, min_documents: int) -> LineIndex:
    change = _counted(documents).select("line", (F.col("n") * sign).alias("change"), F.lit(0).cast("long").alias("before"))
    if index:
        change = change.unionByName(index.counts.select("line", F.lit(0).cast("long").alias("change"), F.col("n").alias("before")))
        change = change.groupBy("line").agg(F.sum("change").alias("change"), F.sum("before").alias("before"))
    counts = stored(change.select("line", (F.col("before") + F.col("change")).alias("n"), "before"), "line-counts")
    is_frequent, was_frequent = F.col("n") >= min_documents, F.col("before") >= min_documents
    frequent = counts.where(is_frequent).count()
    shard_bits = max(0, (-(-frequent // SHARD_LINES) - 1).bit_length())
    if index and index.shard_bits >= shard_bits:
        shard_bits, filters = index.shard_bits, index.filters
        changes = counts.where(is_frequent != was_frequent).select("line", is_frequent.alias("enters"))
    else:
        filters, changes = None, counts.where(is_frequent).select("line", F.lit(True).alias("enters"))
    return LineIndex(counts.where("n > 0").select("line", "n"), stored(_refiltered(changes, filters, shard_bits), "line-filters"), shard_bits, min_documents)


def line_index(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """Index the lines of ``documents``; every row counts as a document."""
    return _updated(None, documents, 1, min_documents)


def with_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    return _updated(index, documents, 1, index.min_documents)


def without_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index as if ``documents``, which it has, had never been added."""
    return _updated(index, documents, -1, index.min_documents)


def _frequent_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id``, ``text_key``, ``lines``: the frequent lines of the documents that have any."""
    room = MAX_FILTER_BYTES // (2 * CuckooFilter.BUCKETS * CuckooFilter.SLOTS)
    aboard = index.filters.where(F.col("shard") < room).toLocalIterator()
    shards = documents.sparkSession.sparkContext.broadcast({row.shard: row.slots for row in aboard})
    shard_bits = index.shard_bits

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter(slots) for shard, slots in shards.value.items()}
        for batch in batches:
            found = [np.unique(np.array(line_hashes(t.as_py()), np.int64)) for t in batch.column("text")]
            row, line = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
            shard = (line.view(np.uint64) >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(line), np.int64)
            maybe = shard >= room
            for i, kept in filters.items():
                maybe[shard == i] = kept.has(line[shard == i])
            maybe &= line != 0
            row = pa.array(row[maybe])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(row), "text_key": batch.column("text_key").take(row), "line": pa.array(line[maybe])})

    texts = documents.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    maybe = texts.mapInArrow(candidates, f"doc_id: {id_type}, text_key: bigint, line: bigint")
    frequent = index.counts.where(F.col("n") >= index.min_documents).select("line")
    return maybe.join(frequent, "line").groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def without_frequent_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``documents`` with ``text`` rid of the lines that ``index`` finds frequent.

    Texts are split at ``\\n``; lines are compared with blanks at both ends
    stripped and A-Z lower-cased, and blank lines always stay.  All columns are
    kept; ``n_lines`` (before) and ``n_dropped`` are added or replaced.  A null
    or empty text is one empty line.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    found = stored(_frequent_lines(documents, index), "frequent-lines").toDF("__id", "__key", "__lines")
    texts = documents.select(*columns).withColumn("text", text_or_empty())
    joined = texts.join(found, texts["doc_id"].eqNullSafe(found["__id"]) & (text_key() == found["__key"]), "left").drop("__id", "__key")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, frequent in zip(batch.column("text"), batch.column("__lines")):
                text, frequent = text.as_py(), set(frequent.as_py() or ())
                lines = text.split("\n")
                kept = [line for line, h in zip(lines, line_hashes(text)) if h not in frequent] if frequent else lines
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_pydict({c: new[c] if c in new else batch.column(c) for c in [*columns, "n_lines", "n_dropped"]})

    added = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return joined.mapInArrow(cut, StructType([*texts.schema.fields, *added]))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines before and dropped, and a digest of what stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = without_frequent_lines(documents, line_index(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
