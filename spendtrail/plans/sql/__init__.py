"""SQL statements (DuckDB dialect) of what the queries return.

``silver_layer.sql`` restates the load rules as a WITH prelude over the raw
tables; each ``{query}.sql`` file is the SELECT that, after the prelude, gives
that query's rows.  Tests compare the DataFrame plans with these statements.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "silver_layer"


def expected_sql(name: str) -> str:
    """Full DuckDB statement for query ``name`` (prelude plus its SELECT)."""
    return (HERE / f"{PRELUDE}.sql").read_text() + "\n" + (HERE / f"{name}.sql").read_text()


def expected_queries() -> dict[str, str]:
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem != PRELUDE)
    return {n: expected_sql(n) for n in names}
