"""spendtrail: Spark jobs for public-sector travel spending.

Layout:

* ``schemas`` — raw export layouts and silver specs (columns, parsing, widths);
* ``functions`` — column expressions: collated keys, Brazilian amounts and dates,
  exact means;
* ``sources`` — raw tables from Parquet, CSV exports and zip archives;
* ``operators`` — the silver layer and its checks, collated grouping, dense keys,
  ranks and constraint checks;
* ``plans`` — the jobs and reports, each ``(spark, folder) -> DataFrame``, plus
  the SQL statements of their results (``plans/sql``);
* ``sinks`` — published tables (``TableStore``) and the JDBC export;
* ``streaming`` — continuous ingest and stateful streaming aggregates.
"""
