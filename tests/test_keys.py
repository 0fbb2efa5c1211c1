"""Dense keys and ranks against brute force on small invented rows."""

import random

from pyspark.sql import functions as F

from spendtrail.operators.keys import competition_rank, dense_index, top_k, with_surrogate_key


def test_surrogate_key_follows_order_with_nulls_and_copies(spark):
    random.seed(3)
    rows = [(random.choice(["a", "b", None, "á"]), random.choice([1, 2, None])) for _ in range(400)]
    rows += [("z", 9)] * 150  # a large group of identical copies
    df = spark.createDataFrame(rows, "s string, n int").repartition(7)
    keyed = with_surrogate_key(df, "id").collect()
    ids = sorted(r.id for r in keyed)
    assert ids == list(range(1, len(rows) + 1))

    def sort_key(s, n):
        return ((s is not None, s or ""), (n is not None, n or 0))
    by_id = sorted(keyed, key=lambda r: r.id)
    assert [sort_key(r.s, r.n) for r in by_id] == sorted(sort_key(s, n) for s, n in rows)


def test_dense_index_descending(spark):
    df = spark.createDataFrame([(i % 13,) for i in range(100)], "m int")
    out = dense_index(df, [F.col("m").desc()], "i").orderBy("i").collect()
    assert [r.i for r in out] == list(range(1, 101))
    assert [r.m for r in out] == sorted((i % 13 for i in range(100)), reverse=True)


def test_competition_rank_matches_brute_force(spark):
    values = [5, 3, 5, None, 1, 3, 3, 9]
    df = spark.createDataFrame([(f"g{i}", v) for i, v in enumerate(values)], "g string, m int")
    got = {r.g: r.r for r in competition_rank(df, "m", "r").collect()}
    for i, v in enumerate(values):
        better = sum(1 for w in values if w is not None and (v is None or w > v))
        assert got[f"g{i}"] == 1 + better


def test_top_k_ties_go_to_smaller_label(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", None)], "l string, m int")
    assert [r.l for r in top_k(df, "m", 2, ["l"]).collect()] == ["c", "a"]
    assert [r.l for r in top_k(df, "m", 4, ["l"]).collect()] == ["c", "a", "b", "d"]


def test_dense_index_plan_and_input(spark):
    """Rows are dealt from stored files, and offsets are a table, however many partitions there are."""
    sizes = []
    for partitions in (3, 40):
        df = spark.range(200).repartition(partitions).selectExpr("id % 7 AS m")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        numbered = dense_index(df, ["m"], "i")
        sizes.append(len(numbered._jdf.queryExecution().analyzed().toString()))
        assert sorted(r.i for r in numbered.collect()) == list(range(1, 201))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert abs(sizes[0] - sizes[1]) < 40  # only the numbers of columns may be longer
    assert dense_index(spark.range(0), ["id"], "i").collect() == []
