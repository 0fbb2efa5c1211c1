from decimal import Decimal
import datetime as dt

import pytest

from spendtrail.functions.parse import br_date, br_decimal, unsigned_int
from spendtrail.functions.text import collated_key


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    value, invalid = fn("s")
    return [(r.v, r.bad) for r in df.select(value.alias("v"), invalid.alias("bad")).collect()]


def test_amounts(spark):
    got = _eval(spark, br_decimal, ["1.234,50", "12.50", "-1,005", "99.999.999,99", " 500,00 ", "", None, "0,00"])
    assert got == [(Decimal("1234.50"), False), (Decimal("1250.00"), False), (Decimal("-1.01"), False),
                   (Decimal("99999999.99"), False), (Decimal("500.00"), False), (None, False), (None, False),
                   (Decimal("0.00"), False)]


@pytest.mark.parametrize("bad", ["abc", "\t", "100.000.000,00", "1,2,3", "-", "\t5"])
def test_invalid_amounts(spark, bad):
    assert _eval(spark, br_decimal, [bad]) == [(None, True)]


def test_dates(spark):
    got = _eval(spark, br_date, ["01/03/2025", "1/2/2025", " 10/05/2025 ", "", None])
    assert got == [(dt.date(2025, 3, 1), False), (dt.date(2025, 2, 1), False), (dt.date(2025, 5, 10), False),
                   (None, False), (None, False)]


@pytest.mark.parametrize("bad", ["31/02/2025", "00/00/0000", "01/02/25", "01/02/2025 10:00", "2025-03-05", "01/01/0000"])
def test_invalid_dates(spark, bad):
    assert _eval(spark, br_date, [bad]) == [(None, True)]


def test_sequences(spark):
    got = _eval(spark, unsigned_int, ["007", " 1 ", "", "-1", "1.5", "x", "99999999999"])
    assert got == [(7, False), (1, False), (None, False), (None, True), (None, True), (None, True), (None, True)]


def test_collated_key(spark):
    df = spark.createDataFrame([("Órgão Alfa ",), ("ORGAO ALFA",), ("orgão alfa",), (None,), ("Orgao Beta",)], "s string")
    keys = [r.k for r in df.select(collated_key("s").alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "ORGAO ALFA"
    assert keys[3] == ""
    assert keys[4] != keys[0]
    # a tab is not a trailing blank
    tab = spark.createDataFrame([("a\t",)], "s string").select(collated_key("s").alias("k")).first().k
    assert tab == "A\t"
