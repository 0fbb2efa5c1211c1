"""Small tables made up for the tests, with the odd rows that real ones have."""

import random

from pyspark.sql import functions as F

#: Columns that a table may have besides its own, named like ones the operators use inside.
CLASHING = ["text_key", "first", "row", "n_words", "n", "size", "line", "seed", "windows", "spans", "root", "scale", "bin", "distance", "kept", "copies_", "number"]


def documents(seed=3, n=60):
    """(doc_id, text, lang, source): copies, near copies, shared passages and
    lines, nulls, blanks, repeated rows and ids, and one very long text."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgéß") for _ in range(draw.randint(1, 7))) for _ in range(300)] + ["The", "THE", "x-y", "10"]
    text = lambda k: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\n", "\t ", "  "]) for _ in range(k))
    passage, line = text(70).strip(), "Subscribe to our letter"
    rows = [(i, text(draw.choice([5, 40, 120, 200])), "en", draw.choice(["a", "b", "ü", None])) for i in range(n)]
    for i in range(0, n, 3):
        rows[i] = (i, f"{text(20)} {passage} {text(30)}", "en", "a")
    rows += [(n + i, f"{rows[i][1]}\n {line.upper() if i % 2 else line} \r\n{text(3)}", "en", "b") for i in range(14)]
    rows += [(200 + i, rows[1][1] * 2, "en", "a") for i in range(5)]
    rows += [(300, None, "en", "a"), (301, "", None, None), (302, " \n\t", "en", "c"), (303, "one", "en", "c"), (304, "one two", "en", "c")]
    rows += [rows[2], (2, "another text under the id 2", "en", "a"), (None, rows[0][1], "en", "a"), (None, None, None, None), (400, text(20_000), "en", "a")]
    return rows


def frame(spark, rows, extra=()):
    df = spark.createDataFrame(rows, "doc_id: bigint, text: string, lang: string, source: string")
    return df.select("*", *[F.lit(f"own {name}").alias(name) for name in extra])


def tables(spark, folder, **frames):
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)
