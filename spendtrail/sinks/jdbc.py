"""Export a table to a relational database through Spark's JDBC writer.

The target table is truncated and reloaded (its definition is kept), rows are
inserted in batches of ``batch_size`` per executor connection, and an empty
DataFrame leaves the table empty.  ``url`` and ``properties`` name the database
and its driver; the JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 50_000


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = BATCH_ROWS, connections: int | None = None) -> None:
    """Replace the rows of ``table`` with ``df``; ``connections`` caps parallel writers."""
    out = df.coalesce(connections) if connections else df
    (out.write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
