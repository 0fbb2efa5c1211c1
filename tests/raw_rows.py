"""Raw tables of a test's own rows."""


def write_raw(spark, folder, tables: dict):
    """Write raw tables given as {name: (columns, rows)}; missing columns are ''."""
    from spendtrail.schemas import RAW_COLUMNS
    for table, (columns, rows) in tables.items():
        full = []
        for r in rows:
            values = dict(zip(columns, r))
            full.append(tuple(values.get(c, "") for c in RAW_COLUMNS[table]))
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table])
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return str(folder)
