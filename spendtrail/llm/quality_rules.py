"""Quality rules: text statistics judged as robust multivariate outliers.

Each document gets a vector of statistics.  Per language and source, the
minimum-covariance-determinant estimate finds the half of the documents that
lie closest together and takes centre and covariance from them alone, so junk
does not shape the measure it is judged by.  Every estimate is blended with a
wider one, as if some documents of the language had been added to the source and
some of the corpus to the language: small sources are judged by their language,
large ones by themselves, and nothing changes abruptly in between.  A document
is rejected if its Mahalanobis distance from that centre is too large and it
lies on the bad side (more symbols, repeats or odd word lengths than the centre).

Everything is SQL functions.  A concentration step is one aggregation: rows are
summed by pool and distance bin, and the nearest bins that hold half of a
pool give its next centre and covariance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"

#: Documents of the wider pool that count towards the estimate of a source or language.
ADDED_DOCUMENTS = 100
#: A chi-squared variable of four degrees of freedom exceeds this once in 10,000.
MAX_DISTANCE = 23.5
#: The median of that variable, used to scale distances.
MEDIAN_DISTANCE = 3.357
#: A pool has settled when a step lowers the log determinant of its factor by less.
SETTLED = 0.01
_BINS_PER_E = 16
PARTS = 16

#: The statistics, and the spread below which differences do not count.
FEATURES = {"word_length": 0.06, "symbols": 0.06, "repeated_lines": 0.15, "repeated_words": 0.15}


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed`` for ``text``.

    ``n_repeat_words`` counts the words inside windows of three that occur more
    than once in the text.  Windows are sorted by hash with their position in
    the low bits of the same number, so equal ones become neighbours without
    leaving the row; neighbours count as equal when their words are.  Null and
    empty texts have no words.
    """
    text, blank = text_or_empty(), f"[{SPACES}]+"
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    df = documents.withColumns({
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, blank)),
        "_lines": lines,
    })
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words"))),
    })
    df = df.withColumn("_windows", F.expr("""
        if(n_words < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, cast(n_words as int) - 3),
            i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i)))"""))
    place = "cast({} & (shiftleft(1L, _bits) - 1) as int)".format
    same = lambda other: f"shiftright(x, _bits) = shiftright({other}, _bits) and " + " and ".join(
        f"get(_words, {place('x')} + {k}) = get(_words, {place(other)} + {k})" for k in range(3))
    df = df.withColumn("_repeated", F.expr(f"""
        sort_array(transform(
            filter(_windows, (x, i) -> ({same("get(_windows, i - 1)")}) or ({same("get(_windows, i + 1)")})),
            x -> x & (shiftleft(1L, _bits) - 1)))"""))
    df = df.withColumn("n_repeat_words", F.expr("""
        aggregate(_repeated, named_struct('last', -3L, 'words', 0L),
            (a, p) -> named_struct('last', p, 'words', a.words + least(3L, p - a.last)), a -> a.words)"""))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed).drop("_words", "_lines", "_bits", "_windows", "_repeated")


def _features() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(F.col("word_chars") / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.log1p(F.col("n_dup_lines") * 10 / words),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * solved[j], range(i), F.col(name) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, [s * s for s in solved])


def _names(letter: str) -> list[str]:
    """The columns of a vector ``m`` or of the lower half of a matrix ``c`` or ``l``."""
    n = range(len(FEATURES))
    return [f"m{i}" for i in n] if letter == "m" else [f"{letter}{i}{j}" for i in n for j in range(i + 1)]


def _factored(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Cholesky factor ``l..`` of the covariance ``c..``, each feature's least spread added."""
    df = moments
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor**2) if i == j else rest / F.col(f"l{j}{j}"))
    return df.select("pool", "n", *_names("m"), *_names("l"))


def _pool(level: int) -> Column:
    """The pool of a row: its source in its language, its whole language, or the corpus."""
    every = F.lit(None).cast("string")
    lang, source = F.col("lang") if level < 2 else every, F.col("source") if level < 1 else every
    return F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))


def _start(rows: DataFrame) -> DataFrame:
    """Medians and quartile ranges per pool, as a first centre and a diagonal covariance."""
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, name in enumerate(FEATURES)]
    groups = rows.groupBy("pool").agg(F.count("*").alias("n"), *quartiles)
    for i in range(len(FEATURES)):
        spread = (F.element_at(f"q{i}", 3) - F.element_at(f"q{i}", 1)) / 1.349
        groups = groups.withColumn(f"m{i}", F.element_at(f"q{i}", 2))
        groups = groups.withColumns({f"c{i}{j}": spread * spread if i == j else F.lit(0.0) for j in range(i + 1)})
    return _factored(groups, list(FEATURES.values()))


def _with_estimates(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with their pool's estimate, of which there are ``PARTS`` copies, so that
    no task gets all rows of a large pool when the estimates are too many to broadcast."""
    part = F.pmod(F.xxhash64(*FEATURES), F.lit(PARTS)).cast("int")
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", part).join(copies, ["pool", "part"], how)


def _concentrated(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Centre and covariance of the nearest half of each pool."""
    names = list(FEATURES)
    near = _with_estimates(rows, groups).select("pool", "n", *names, F.floor(F.log(_distance() + 1e-6) * _BINS_PER_E).alias("bin"))
    sums = {f"s{i}": F.sum(a) for i, a in enumerate(names)}
    sums |= {f"s{i}{j}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])}
    bins = near.groupBy("pool", "n", "bin").agg(F.count("*").alias("size"), *[c.alias(k) for k, c in sums.items()])
    inner = Window.partitionBy("pool").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    half = F.floor((F.col("n") + len(FEATURES) + 1) / 2)
    bins = bins.withColumn("before", F.coalesce(F.sum("size").over(inner), F.lit(0))).where(F.col("before") < half)
    totals = bins.groupBy("pool", "n").agg(F.sum("size").alias("size"), *[F.sum(k).alias(k) for k in sums])
    means = {f"m{i}": F.col(f"s{i}") / F.col("size") for i in range(len(names))}
    covariances = {f"c{i}{j}": F.col(f"s{i}{j}") / F.col("size") - means[f"m{i}"] * means[f"m{j}"] for i in range(len(names)) for j in range(i + 1)}
    return _factored(totals.withColumns(means | covariances), list(FEATURES.values()))


def _log_determinant(estimate: str) -> Column:
    return reduce(lambda a, b: a + b, [F.log(f"{estimate}.l{i}{i}") for i in range(len(FEATURES))])


def robust_pools(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre ``m..`` and covariance ``c..`` of the
    rows of each ``pool``, with its number of rows ``n``.

    A pool takes part in concentration steps for as long as they lower its
    determinant.  The covariance is scaled so that half of the pool's rows lie
    within the distance that half of all normal vectors have.
    """
    estimate = F.struct("n", *_names("m"), *_names("l"))
    groups = stored(_concentrated(rows, _start(rows)).select("pool", estimate.alias("best"), F.lit(True).alias("moving")), "quality-groups")
    while not (moving := groups.where("moving").select("pool", "best.*")).isEmpty():
        nearer = _concentrated(rows, moving).select("pool", estimate.alias("next"))
        falls = F.coalesce(_log_determinant("next") < _log_determinant("best") - SETTLED, F.lit(False))
        groups = stored(groups.join(nearer, "pool", "left").select("pool", F.when(falls, F.col("next")).otherwise(F.col("best")).alias("best"), falls.alias("moving")), "quality-groups")
    groups = groups.select("pool", "best.*")
    distances = _with_estimates(rows, groups).select("pool", _distance().alias("distance"))
    scale = distances.groupBy("pool").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    products = {f"c{i}{j}": F.col("scale") * reduce(lambda a, b: a + b, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j + 1)])
                for i in range(len(FEATURES)) for j in range(i + 1)}
    return stored(groups.join(scale, "pool").withColumns(products).select("pool", "n", *_names("m"), *_names("c")), "quality-groups")


def _blended(groups: DataFrame, wider: DataFrame, key: Column) -> DataFrame:
    """Moments of each pool together with ``ADDED_DOCUMENTS`` of the wider pool ``key``."""
    wider = wider.select(F.col("pool").alias("_wider"), *[F.col(c).alias(f"_{c}") for c in _names("m") + _names("c")])
    own = F.col("n") / (F.col("n") + ADDED_DOCUMENTS)
    mixed = {c: own * F.col(c) + (1 - own) * F.col(f"_{c}") for c in _names("m") + _names("c")}
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            mixed[f"c{i}{j}"] += own * (1 - own) * (F.col(f"m{i}") - F.col(f"_m{i}")) * (F.col(f"m{j}") - F.col(f"_m{j}"))
    joined = groups.withColumn("_wider", key).join(wider, "_wider")
    return joined.select("pool", "n", *[c.alias(name) for name, c in mixed.items()])


def source_estimates(passed: DataFrame) -> DataFrame:
    """Centre and Cholesky factor by which the documents of each source are judged."""
    pools = robust_pools(passed.select(F.explode(F.array(*map(_pool, range(3)))).alias("pool"), *FEATURES))
    sources, languages, corpus = (pools.where(F.col("pool.level") == level) for level in range(3))
    whole = F.struct(F.lit(2).alias("level"), *[F.lit(None).cast("string").alias(c) for c in ("lang", "source")])
    language = F.struct(F.lit(1).alias("level"), F.col("pool.lang").alias("lang"), F.lit(None).cast("string").alias("source"))
    blended = _blended(sources, _blended(languages, corpus, whole), language)
    return stored(_factored(blended, [0.0] * len(FEATURES)), "quality-sources")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document row.

    Returns ``doc_id``, ``text_key``, the statistics of ``text_statistics``,
    ``base_failed``, ``distance`` (null where a base rule failed) and ``kept``.
    Documents that fail a base rule are rejected and do not take part in the
    estimate.  Null languages and sources count as a language and a source.
    """
    measured = text_statistics(documents.select("doc_id", "lang", "source", text_key().alias("text_key"), "text")).drop("text")
    rows = stored(measured.withColumns(_features()), "text-statistics")
    judged = _with_estimates(rows.withColumn("pool", _pool(0)), source_estimates(rows.where("not base_failed")), "left")
    beyond = {name: F.col(name) - F.col(f"m{i}") for i, name in enumerate(FEATURES)}
    beyond["word_length"] = F.abs(beyond["word_length"])  # words can be too short as well
    worse = reduce(lambda a, b: a | b, [beyond[name] > 3 * floor for name, floor in FEATURES.items()])
    distance = F.when(~F.col("base_failed"), _distance())
    outlier = F.coalesce((distance > MAX_DISTANCE) & worse, F.lit(False))
    return judged.select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"), (~F.col("base_failed") & ~outlier).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is fit for training."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("text_key")


def fit_documents(documents: DataFrame) -> DataFrame:
    """The documents, all columns, that the quality rules keep."""
    rejected = stored(quality_verdicts(documents).where("not kept").select("doc_id", "text_key").distinct(), "rejected")
    same = documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (text_key() == rejected["text_key"])
    return documents.join(rejected, same, "left_anti")
