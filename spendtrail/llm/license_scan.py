"""Finding license notices in texts, by MinHash bands over text windows.

A notice is a set of five-word shingles.  For every length that notices have,
texts are read through overlapping windows of that length.  The smallest hashes
of a window's shingles under ``BANDS`` different hash functions are its bands;
one band in common with a notice retrieves it.  Windows start every quarter of
their length, so some window overlaps a notice's shingles, 80% of them present,
with a Jaccard similarity of at least 0.5, and all bands miss it with a
probability of at most 2**-BANDS.  The notice's shingles are then looked up one
by one in the text around the window.

Notices of related licenses share most of their shingles, so a place in a text
can match several.  It counts for the license whose notice has the most shingles
there.

Shingles that no notice has are common and cannot start a match, so windows of a
length are laid only where a shingle of such a notice occurs.  Everything is SQL
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.license_templates import LICENSES
from spendtrail.llm.tables import read_table, stored, text_or_empty

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 24


def _shingles(text: Column) -> Column:
    """Hashes of all five-word shingles in order (A-Z lower-cased, punctuation ignored)."""
    words = F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))))[0]


def _bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each hash function."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    return F.array(*map(least, range(BANDS)))


def _windows(hits: Column, length: int) -> Column:
    """Windows of ``length`` shingles, a quarter of it apart, that contain a hit."""
    step = max(1, length // 4)
    numbers = F.transform(hits, lambda h: F.sequence(F.greatest(F.floor((h - length + step) / step), F.lit(0)), F.floor(h / step)))
    return F.transform(F.array_distinct(F.flatten(numbers)), lambda n: F.struct(F.lit(length).alias("length"), (n * step).cast("int").alias("start")))


def _located(found: DataFrame) -> DataFrame:
    """``found`` with ``at``, where the notice would start in the text, and ``matched``, how many of its shingles are in place there."""
    slack = F.floor(F.col("length") / 4)
    first = F.greatest(F.col("start") - slack, F.lit(0))
    near = F.slice("around", (first - F.greatest(F.col("start") - F.col("length"), F.lit(0)) + 1).cast("int"), (F.col("length") + 2 * slack).cast("int"))
    places = F.transform(near, lambda s, i: F.struct(F.array_position("wanted", s).alias("number"), (first + i + 1 - F.array_position("wanted", s)).alias("at")))
    found = found.withColumn("places", F.filter(places, lambda p: p["number"] > 0))
    found = found.withColumn("at", F.get(F.array_sort(F.col("places.at")), F.floor(F.size("places") / 2).cast("int")))
    in_place = F.filter("places", lambda p: F.abs(p["at"] - F.col("at")) <= slack)
    return found.withColumn("matched", F.size(F.array_distinct(F.transform(in_place, lambda p: p["number"])))).drop("places")


def _best_in_place(found: DataFrame, longest: int) -> DataFrame:
    """``found`` without notices that another license's notice surpasses over most of the same words."""
    found = stored(found.withColumn("part", F.floor(F.col("at") / longest)), "licenses-found")
    names = ["row", "license", "length", "at", "matched", "containment"]
    others = found.select(*[F.col(name).alias(f"_{name}") for name in names], F.explode(F.array(*[F.col("part") + i for i in (-1, 0, 1)])).alias("_part")).distinct()
    shared = F.least(F.col("at") + F.col("length"), F.col("_at") + F.col("_length")) - F.greatest("at", "_at")
    better = F.struct("_matched", "_containment") > F.struct("matched", "containment")
    return found.join(others, (F.col("row") == F.col("_row")) & (F.col("part") == F.col("_part")) & (F.col("license") != F.col("_license"))
                      & (2 * shared > F.least("length", "_length")) & better, "left_anti")


def license_notices(documents: DataFrame, licenses: Sequence[tuple[str, str]] = tuple(LICENSES)) -> DataFrame:
    """License notices found in ``documents``.

    ``licenses`` pairs a license's name with the wording of a notice of at least
    five words; a license can have several.  A notice is found where at least
    80% of its shingles occur close together and no other license's notice
    matches more of the same words.  Returns one row per document row
    and license found: ``doc_id``, ``license``, ``first_word`` (where the first
    such place starts) and ``containment`` (the best share).  Null and empty
    texts have none.
    """
    spark = documents.sparkSession
    notices = spark.createDataFrame([(i, *x) for i, x in enumerate(licenses)], "notice: int, license: string, text: string")
    notices = notices.select("notice", "license", F.array_distinct(_shingles(F.col("text"))).alias("wanted")).where(F.size("wanted") > 0)
    notices = stored(notices.withColumns({"length": F.size("wanted"), "bands": _bands(F.col("wanted"))}), "license-notices")
    known: dict[int, list[int]] = {}  # by length, as many as the notices have
    for row in notices.select("length", F.explode("wanted").alias("shingle")).distinct().collect():
        known.setdefault(row.length, []).append(row.shingle)
    every = list({shingle for shingles in known.values() for shingle in shingles})

    texts = documents.select("doc_id", _shingles(text_or_empty()).alias("shingles"), F.monotonically_increasing_id().alias("row"))
    hits = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(every), i)), lambda i: i.isNotNull())
    texts = texts.withColumn("hits", hits).where(F.size("hits") > 0)
    starts = F.flatten(F.array(*[
        _windows(F.filter("hits", lambda h: F.get("shingles", h).isin(shingles)), length) for length, shingles in known.items()]))
    windows = texts.select("doc_id", "row", "shingles", F.explode(starts).alias("w")).select(
        "doc_id", "row", "w.length", "w.start", F.slice("shingles", F.col("w.start") + 1, F.col("w.length")).alias("window"),
        F.slice("shingles", F.greatest(F.col("w.start") - F.col("w.length"), F.lit(0)) + 1, 3 * F.col("w.length")).alias("around"))
    windows = windows.withColumn("bands", _bands(F.col("window")))

    retrieved = windows.select("doc_id", "row", "length", "start", "around", F.posexplode("bands").alias("band", "least")).join(
        notices.select("notice", "license", "wanted", "length", F.posexplode("bands").alias("band", "least")), ["length", "band", "least"])
    share = F.size(F.array_intersect("wanted", "around")) / F.size("wanted")
    found = retrieved.withColumn("containment", share).where(F.col("containment") >= MIN_CONTAINMENT)
    found = _located(found).select("row", "doc_id", "license", "length", "start", "at", "matched", "containment").distinct()
    found = _best_in_place(found, max(known))
    return found.groupBy("row", "doc_id", "license").agg(F.min("start").alias("first_word"), F.max("containment").alias("containment")).drop("row")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents say they are under."""
    return license_notices(read_table(spark, folder, "documents"))
