"""Benchmark decontamination by winnowing.

Every window of a benchmark item is represented by its seed: the word sequence
of ``SEED_WORDS`` with the smallest hash inside the window.  Equal windows have
equal seeds, so a document that contains a benchmark window also contains its
seed, whatever surrounds it.  Documents and benchmark meet on seeds; a shared
seed is then extended to the full window around it.

The seeds of the benchmark are first summarised in a bit set, which every
document task holds.  It only spares the shuffle the seeds that no item has; what
passes it is joined exactly.

Items are listed once for each combination of windows found, not for each
document, so a phrase that a whole benchmark shares stays cheap however many
documents use it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty
from spendtrail.llm.words import ALPHANUMERIC, LOWER, Sequences, Words, as_long, sliding_minimum, text_slices

WINDOW_WORDS = 10
SEED_WORDS = 5
#: The bit set holds 2**n bits, n between these (1 to 32 megabytes) and large enough
#: that at most one in ``BITS_PER_SEED`` other windows passes while the upper end allows it.
FILTER_BITS = (23, 28)
BITS_PER_SEED = 1000

_WINDOW = "begin: int, length: int, seed: bigint, window: bigint"


def _winnowed(words: Words, length: int, keep_short: bool) -> tuple[np.ndarray, np.ndarray, Sequences]:
    """Starts of all windows of ``length`` words, and the hash of each one's seed."""
    seed_words = min(SEED_WORDS, length)
    sequences = Sequences(words.hashes)
    begin = words.windows(length)
    if keep_short:  # items of exactly this many words
        begin = begin[np.isin(begin, words.first[:-1][np.diff(words.first) == length])]
    starts = np.arange(max(len(words.hashes) - seed_words + 1, 0))
    seeds = sequences.hashes(starts, starts + seed_words)
    if not len(begin):
        return begin, np.zeros(0, np.uint64), sequences
    return begin, seeds[sliding_minimum(seeds, length - seed_words + 1)[begin]], sequences


def _windows_by_row(batches: Iterable[pa.RecordBatch], lengths: Iterable[tuple[int, bool]], keep) -> Iterator[pa.RecordBatch]:
    """Rows without their text, with their number of words and the windows whose seed ``keep`` admits."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch, "text"):
            words = Words(LOWER[data], bounds, ALPHANUMERIC)
            found = []
            for length, whole_items in lengths:
                begin, seeds, sequences = _winnowed(words, length, whole_items)
                kept = keep(seeds)
                begin, seeds = begin[kept], seeds[kept]
                found.append((begin, np.full(len(begin), length), seeds, sequences.hashes(begin, begin + length)))
            begin, length, seeds, windows = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(begin, kind="stable")
            begin, length, seeds, windows = begin[order], length[order], seeds[order], windows[order]
            at = np.searchsorted(begin, words.first)
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            items = pa.StructArray.from_arrays(
                [pa.array((begin - words.first[row]).astype(np.int32)), pa.array(length.astype(np.int32)), as_long(seeds), as_long(windows)],
                ["begin", "length", "seed", "window"])
            columns = {n: rows.column(n) for n in rows.schema.names if n != "text"}
            columns |= {"n_words": pa.array(np.diff(words.first)), "windows": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), items)}
            yield pa.RecordBatch.from_pydict(columns)


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each different window of the benchmark with the ids of the items that have it."""
    lengths = [(WINDOW_WORDS, False), *((n, True) for n in range(1, WINDOW_WORDS))]

    def windows(batches):
        return _windows_by_row(batches, lengths, lambda seeds: np.ones(len(seeds), bool))

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    rows = items.mapInArrow(windows, f"item_id: {id_type}, n_words: bigint, windows: array<struct<{_WINDOW}>>")
    flat = rows.select("item_id", F.inline("windows"))
    windows = flat.groupBy("length", "seed", "window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return stored(windows.withColumn("shared_by", F.xxhash64("items")), "benchmark-windows")


def _seed_filter(windows: DataFrame) -> tuple[int, np.ndarray]:
    """A bit for each possible value of the leading bits of a seed, and their number."""
    bits = min(max((BITS_PER_SEED * windows.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    at = F.shiftrightunsigned("seed", 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    packed = np.zeros((1 << bits) // 64, np.int64)
    words = windows.select(F.shiftright(at, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit"))
    for word, value in words.toLocalIterator():
        packed[word] = value
    return bits, packed.view(np.uint64)


def _hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """A row per document row: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and
    ``combination``, the ``shared_by`` of all windows found, sorted."""
    lengths = [(row.length, False) for row in windows.select("length").distinct().collect()] or [(WINDOW_WORDS, False)]
    bits, seed_filter = _seed_filter(windows)

    def admitted(seeds: np.ndarray) -> np.ndarray:
        at = seeds >> np.uint64(64 - bits)
        return (seed_filter[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def candidates(batches):
        return _windows_by_row(batches, lengths, admitted)

    texts = documents.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    seeded = texts.mapInArrow(candidates, f"doc_id: {id_type}, text_key: bigint, n_words: bigint, windows: array<struct<{_WINDOW}>>")
    rows = stored(seeded.withColumn("row", F.monotonically_increasing_id()), "document-seeds")

    found = rows.select("row", F.inline("windows")).join(windows.drop("items"), ["seed", "window", "length"])
    spans = F.sort_array(F.collect_set(F.struct("begin", (F.col("begin") + F.col("length")).alias("end"))))
    hits = found.groupBy("row").agg(spans.alias("spans"), F.sort_array(F.collect_set("shared_by")).alias("combination"))
    covered = F.expr("""aggregate(spans, named_struct('reached', 0, 'words', 0L),
        (a, s) -> named_struct('reached', greatest(a.reached, s.end), 'words', a.words + greatest(s.end - greatest(a.reached, s.begin), 0)),
        a -> a.words)""")
    hits = hits.select("row", covered.alias("n_hit"), "combination")
    return rows.drop("windows").join(hits, "row", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("combination", F.array().cast("array<bigint>")).alias("combination"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which words of each document lie inside a benchmark window, and whose they are.

    Words are runs of letters and digits, A-Z lower-cased.  A window is
    ``WINDOW_WORDS`` consecutive words of an item, or the whole item when it is
    shorter.  Returns two tables.  The first has a row per document row:
    ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside any occurring
    window) and ``combination``, a key into the second.  That one lists, for each
    ``combination`` other than the empty one, the ``items`` with occurring windows
    (sorted ids; items without an id count as hits but are not listed).  Null and
    empty texts have no words; an empty benchmark hits nothing; other columns of
    either table are ignored.
    """
    windows = _benchmark_windows(benchmark)
    hits = stored(_hits(documents, windows), "benchmark-hits")
    shared = windows.select("shared_by", F.explode("items").alias("item")).distinct()
    each = hits.select("combination").distinct().select("combination", F.explode("combination").alias("shared_by"))
    items = F.sort_array(F.collect_set("item")).alias("items")  # leaves out nulls
    return hits, each.join(shared, "shared_by", "left").groupBy("combination").agg(items)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words and which benchmark items it leaks."""
    hits, items = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    digests = items.select("combination", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"))
    return hits.join(digests, "combination", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that share no window with the benchmark."""
    leaking = stored(_hits(documents, _benchmark_windows(benchmark)).where("n_hit > 0").select("doc_id", "text_key").distinct(), "leaking")
    same = documents["doc_id"].eqNullSafe(leaking["doc_id"]) & (text_key() == leaking["text_key"])
    return documents.join(leaking, same, "left_anti")
