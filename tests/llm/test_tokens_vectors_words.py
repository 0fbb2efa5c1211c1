"""Token alignment, vector search and spelling variants against plain statements of them."""

import os
import random

import brute
import pytest
from pyspark.sql import functions as F
from samples import CLASHING, documents, frame, rows_of

from spendtrail.llm import spelling_variants, token_alignment, vector_search

# Made up for the test: blanks of all kinds, signs that one tokenizer writes as another, names of special tokens.
ODD_TEXTS = ["a\n b\t\tc  \n", " ", "  x", "x  ", "\n\n", "a▁b", "<|endoftext|> <0x41> </s>", "it's 10,000.5 €", "   x", "日本語 \U0001f600!", "a\x00b", "\x1c \x1d y\x85 z", "a" * 3000]


def test_token_alignment(spark):
    rows = documents(n=30) + [(500 + i, text, "en", "a") for i, text in enumerate(ODD_TEXTS)]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_BPE, token_alignment.PIECES)]
    found = token_alignment.token_alignment(frame(spark, rows, CLASHING), *files)
    assert rows_of(found) == sorted(brute.token_alignment([row[:2] for row in rows], *files), key=repr)
    assert token_alignment.token_alignment(frame(spark, []), *files).collect() == []


def test_tokens_of_very_long_blanks():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, token_alignment.BYTE_BPE)) as definition, open(os.path.join(folder, token_alignment.PIECES), "rb") as model:
        aligner = token_alignment.Aligner(definition.read(), model.read())
    text = "x" + " " * 1_200_000 + "y"
    found = aligner.align([text, "x y"])
    assert b"".join(map(aligner.a.pieces.__getitem__, aligner.a.encode(text))) == text.encode()
    assert found["n_links"][0].as_py() == sum(link["times"] for link in found["links"][0].as_py()) >= found["n_a"][0].as_py()
    assert found["n_groups"][1].as_py() == 2


@pytest.mark.parametrize("shard_rows", [10_000, 70])
def test_vector_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    draw = random.Random(5)
    copied = [draw.randint(-3, 3) / 4 for _ in range(6)]
    vectors = [[draw.randint(-9, 9) / 4 for _ in range(6)] for _ in range(150)] + [copied] * 90  # many ties
    rows = [(i, vector) for i, vector in enumerate(vectors)]
    rows += [rows[10], (20, copied), (900, [1.0, 2.0]), (910, [3.0, -1.0]), (920, []), (930, None), (940, [None] * 6), (950, [float("nan")] * 6), (960, [float("inf")] + [0.0] * 5), (None, copied), (970, [2.0**40] * 6)]
    given = spark.createDataFrame(rows, "vec_id: bigint, embedding: array<float>").withColumn("row", F.lit("own")).withColumn("score", F.lit("own"))
    found = vector_search.top_products(given, F.col("vec_id") % 10 == 0, k=4, scale=4)
    sound = lambda vector: vector is not None and all(x is not None and abs(x) < float("inf") for x in vector)
    plain = [(i, [int(x * 4) for x in vector] if sound(vector) else None, i % 10 == 0) for i, vector in rows if i is not None]
    within = lambda rows: sorted((*row[:3], min(row[3], 2**63 - 1024)) for row in rows)
    assert within(map(tuple, found.collect())) == within(brute.top_products(plain, 4))
    assert vector_search.top_products(given.limit(0), F.lit(True)).collect() == []


def test_spelling_variants(spark):
    draw = random.Random(7)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(3, 6))) for _ in range(150)] + ["a" * n for n in range(3, 40)] + ["ABAB", "abab", "x" * 2000, "x" * 1999, "x" * 1000 + "y" + "x" * 999]
    texts = [draw.choice([" ", "-", "1", "日"]).join(draw.choice(words[: draw.choice([10, 60, len(words)])]) for _ in range(200)) for _ in range(40)] + [None, "", "ab", " ".join(words * 2)]
    given = spark.createDataFrame([(text, "own") for text in texts], "text: string, n: string")
    found = spelling_variants.spelling_variants(given, 4, 3, 2)
    assert rows_of(found) == sorted(brute.spelling_variants(texts, 4, 3, 2), key=repr)
    assert any(r.root not in (r.word, r.form) for r in found.collect())
    assert spelling_variants.spelling_variants(given.where("text = 'ab'")).collect() == []
