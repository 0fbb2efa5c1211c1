"""Removing passages that repeat across documents, by seed and extend.

A window is ``WINDOW_WORDS`` consecutive words.  Its seed is the sequence of
``SEED_WORDS`` inside it with the smallest hash, so equal windows have equal
seeds.  Neighbouring windows mostly share a seed; such a stretch is one row:

1. Documents meet on seeds.  Seeds of one document only are done with.
2. Stretches around a shared seed that are equal as a whole, as in copies, are
   settled together: all but the document with the smallest id repeat it.
3. Where different stretches share a seed, the seed is extended to either side,
   window by window, in one document per different stretch, and each window is
   credited to the smallest id that has it.

Overlapping repeated windows form the maximal repeats, which are cut.  Every
step groups by a hash and keeps a minimum, so a passage in a million documents
costs a million rows, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty
from spendtrail.llm.words import NOT_SPACE, Sequences, Words, as_long, sliding_minimum, text_slices

WINDOW_WORDS = 50
SEED_WORDS = 10


def _stretches(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row per stretch of windows with the same seed: seed, hash of the whole stretch, first window, windows."""
    seed_words = min(SEED_WORDS, length)
    for batch in batches:
        for rows, data, bounds in text_slices(batch, "text"):
            words = Words(data, bounds, NOT_SPACE)
            begin = words.windows(length)
            if not len(begin):
                continue
            sequences = Sequences(words.hashes)
            starts = np.arange(len(words.hashes) - seed_words + 1)
            seeds = sequences.hashes(starts, starts + seed_words)
            seed_at = sliding_minimum(seeds, length - seed_words + 1)[begin]
            row = np.searchsorted(words.first, begin, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (np.diff(seed_at) != 0) | (np.diff(row) != 0)]))
            windows = np.diff(np.append(new, len(begin)))
            first, row = begin[new], row[new]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").take(pa.array(row)), "text_key": rows.column("text_key").take(pa.array(row)),
                "seed": as_long(seeds[seed_at[new]]), "stretch": as_long(sequences.hashes(first, first + windows + length - 1)),
                "begin": pa.array((first - words.first[row]).astype(np.int32)), "windows": pa.array(windows.astype(np.int32))})


def _extended(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row per window of the stretches listed with each text."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch, "text"):
            words = Words(data, bounds, NOT_SPACE)
            listed = rows.column("stretches")
            row = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            stretches = listed.flatten()
            first, windows, seeds = (stretches.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            each = np.repeat(np.arange(len(first)), windows)
            begin = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = words.first[row[each]] + begin
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").take(pa.array(row[each])), "text_key": rows.column("text_key").take(pa.array(row[each])),
                "seed": pa.array(seeds[each]), "window": as_long(Sequences(words.hashes).hashes(at, at + length)),
                "begin": pa.array(begin.astype(np.int32))})


def repeated_spans(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Word ranges covered by windows that also start in a document with a smaller id.

    Returns ``doc_id``, ``text_key`` and ``spans``, an array of ``begin``,
    ``end`` word positions (they may overlap), for documents that have any.
    Texts shorter than a window, null or empty have none; documents without an
    id neither lose words nor claim any; rows with the same id do not repeat
    each other.
    """
    texts = documents.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text")).where("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id: {id_type}, text_key: bigint, seed: bigint"

    stretches = stored(texts.mapInArrow(lambda b: _stretches(b, length), f"{keys}, stretch: bigint, begin: int, windows: int"), "stretches")
    seeds = stretches.groupBy("seed").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("stretch") < F.max("stretch")).alias("differ"))
    shared = stored(stretches.join(stored(seeds.where("first < last").select("seed", "differ"), "shared-seeds"), "seed"), "shared-stretches")

    firsts = stored(shared.groupBy("seed", "stretch").agg(F.min("doc_id").alias("first")), "first-stretches")
    settled = shared.join(firsts, ["seed", "stretch"])
    copies = settled.where("first < doc_id").select("doc_id", "text_key", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end"))

    open_ends = settled.where("first = doc_id and differ").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("begin", "windows", "seed")).alias("stretches"))
    windows = stored(
        texts.dropDuplicates(["doc_id", "text_key"]).join(open_ends, ["doc_id", "text_key"])
        .mapInArrow(lambda b: _extended(b, length), f"{keys}, window: bigint, begin: int"), "extended-windows")
    first_windows = stored(
        windows.groupBy("seed", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"),
        "first-windows")
    extended = windows.join(first_windows, ["seed", "window"]).where("first < doc_id").select(
        "doc_id", "text_key", "begin", (F.col("begin") + length).alias("end"))
    return copies.unionByName(extended).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_py().encode().split()
            n_words.append(len(words))
            if spans.is_valid:
                removed = np.zeros(len(words) + 1, np.int32)
                np.add.at(removed, spans.values.field(0).to_numpy(), 1)
                np.add.at(removed, spans.values.field(1).to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(removed[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "spans")}
        columns |= {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
        yield pa.RecordBatch.from_pydict(columns)


def without_repeated_passages(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each document's words outside its repeated spans.

    Words are runs of non-blank characters (space, tab and line ends are
    blank).  Returns a row per document row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by one space (empty for
    null and empty texts).
    """
    spans = repeated_spans(documents, length)
    texts = documents.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["doc_id", "text_key"], "left").drop("text_key").mapInArrow(
        _cut, f"doc_id: {id_type}, n_words: bigint, n_removed: bigint, kept: string")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, words before and removed, and a digest of what stays."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
