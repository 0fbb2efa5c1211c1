"""Exact decimal statistics.

Spark's ``avg`` over a narrow decimal may be rewritten to a floating-point form,
and a decimal division followed by a cast rounds twice.  ``exact_mean`` divides
in integers instead, so the mean is the true quotient rounded half away from
zero to the requested scale, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: str, count: str, dtype: str = "decimal(14,6)", scale: int = 6) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` names a decimal column (the sum of the non-null values) and
    ``count`` a count column; the result is null when ``count`` is 0 or null.
    """
    return F.expr(exact_mean_sql(f"`{total}`", f"`{count}`", dtype, scale))


def exact_mean_sql(total: str, count: str, dtype: str = "decimal(14,6)", scale: int = 6) -> str:
    """SQL form of :func:`exact_mean` over two SQL expressions."""
    unit = 10 ** scale
    scaled = f"CAST(({total}) * CAST({unit} AS DECIMAL(38,0)) AS DECIMAL(38,0))"
    quotient = f"((2 * abs({scaled}) + ({count})) div (2 * ({count})))"
    signed = f"(CASE WHEN ({total}) < 0 THEN -{quotient} ELSE {quotient} END)"
    return f"CASE WHEN ({count}) > 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) / {unit} AS {dtype}) END"
