"""Collated grouping against a brute force on random small rows."""

import unicodedata
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrail.functions.stats import exact_mean
from spendtrail.operators.grouping import count_of, distinct_count, grouped, mean, rows, total

# Made-up spellings of a few names, differing in case, accents and trailing blanks.
NAMES = ["Órgão", "orgao", "ORGÃO ", "Fundo", "fundo  ", "FÜNDO", "", " a", "A", None]


def key(s):
    s = (s or "").rstrip(" ")
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return s.upper()


def half_up_mean(values):
    if not values:
        return None
    q = sum(values) / len(values)
    return q.quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP")


row = st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES), st.integers(0, 5),
                st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2,
                                                 allow_nan=False, allow_infinity=False)))


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_two_label_grouping(spark, data):
    df = spark.createDataFrame(data, "a string, b string, t int, v decimal(10,2)")
    out = grouped(df, [("a", "a"), ("b", "b")],
                  [rows("n"), count_of("nn", "v"), total("s", "v", "decimal(20,2)"),
                   mean("m", "v"), distinct_count("trips", "t")]).collect()
    groups = defaultdict(list)
    label_a, label_b = defaultdict(list), defaultdict(list)
    for a, b, t, v in data:
        groups[(key(a), key(b))].append((t, v))
        label_a[key(a)].append(a or "")
        label_b[key(b)].append(b or "")
    want = {}
    for (ka, kb), members in groups.items():
        vals = [v for _, v in members if v is not None]
        want[(min(label_a[ka]), min(label_b[kb]))] = (
            len(members), len(vals), sum(vals) if vals else None, half_up_mean(vals),
            len({t for t, _ in members}))
    got = {(r.a, r.b): (r.n, r.nn, r.s, r.m, r.trips) for r in out}
    assert got == want


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("2.00"), 3)],
                               "s decimal(20,2), c long")
    got = [r.m for r in df.select(exact_mean("s", "c").alias("m")).collect()]
    assert got == [Decimal("0.005000"), Decimal("-0.005000"), Decimal("0.666667")]
