"""Data-quality reports: the silver load's checks, measured and explained.

Scope follows the load: every raw trip row, and the child rows whose trip id
matches a silver trip (orphans are dropped unchecked).  Each table is checked in
one pass: a single aggregation counts every (rule, column) flag at once and the
result is unpivoted into report rows, so adding a rule adds a column to the
aggregation, not a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key, is_empty, text_length
from spendtrail.operators.silver import KEY, ORPHAN, RAW_ID, SilverLayer, repeated_ids
from spendtrail.operators.validate import column_checks, rule_flag
from spendtrail.plans.common import layer
from spendtrail.schemas import CHILD_TABLES, LOAD_TABLES, ORPHAN_RULE, RAW_COLUMNS, SPECS, TRIP_ID
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot(one_row: DataFrame, entries: list[tuple[dict, str]], value_names: list[str],
             shared: tuple[str, ...] = ()) -> DataFrame:
    """Turn a one-row aggregate into rows: ``entries`` pairs literal columns with
    the prefix of their value columns (``{prefix}{value_name}``); ``shared``
    columns are repeated on every row."""
    structs = []
    for literals, prefix in entries:
        fields = [F.lit(v).alias(k) for k, v in literals.items()]
        fields += [F.col(f"`{prefix}{v}`").alias(v) for v in value_names]
        fields += [F.col(c) for c in shared]
        structs.append(F.struct(*fields))
    return one_row.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


# ---- per-column checks ----------------------------------------------------------

def column_violations(silver: SilverLayer, tables: Iterable[str], rule: str | None = None) -> DataFrame:
    """Rows per (table, rule, raw column) in the load's scope, with the declared
    width and the longest value for width checks.  With ``rule`` only its checks
    are evaluated, and only their columns read.

    Columns: table, rule, column, width, rows, max_length.
    """
    parts = []
    for table in tables:
        checks = [c for c in column_checks(SPECS[table]) if rule in (None, c.rule)]
        if not checks:
            continue
        scoped = silver.checked(table, keep_raw=True)
        aggs: list[Column] = []
        entries = []
        for i, c in enumerate(checks):
            prefix = f"c{i}_"
            length = text_length(F.col(f"`raw:{c.column}`"))
            aggs += [F.count(F.when(F.col(c.flag), F.lit(1))).alias(prefix + "rows"),
                     F.max(F.when(F.col(c.flag), length)).cast("int").alias(prefix + "max_length")]
            entries.append(({"table": table, "rule": c.rule, "column": c.column, "width": c.width}, prefix))
        one = scoped.agg(*aggs)
        part = _unpivot(one, entries, ["rows", "max_length"])
        parts.append(part.withColumn("width", F.col("width").cast("int")))
    return _union(parts)


def _column_report(spark: SparkSession, folder: str, rule: str, tables=LOAD_TABLES) -> DataFrame:
    silver = layer(spark, folder, *tables)
    return column_violations(silver, tables, rule).filter(F.col("rows") > 0)


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose checked amounts (per diems, fare, fee, payment, per-diem count) are below zero."""
    return _column_report(spark, folder, "negative_amount").select("table", "column", "rows")


def invalid_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank amounts that are not Brazilian-format decimals fitting 8+2 digits."""
    return _column_report(spark, folder, "invalid_amount").select("table", "column", "rows")


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank dates that are not real d/M/yyyy calendar dates."""
    return _column_report(spark, folder, "invalid_date").select("table", "column", "rows")


def over_width_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer (trailing blanks aside) than their silver column allows."""
    return _column_report(spark, folder, "too_long").select("table", "column", "width", "rows", "max_length")


def invalid_leg_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invalid leg numbers (non-orphan legs) with their row counts."""
    legs = layer(spark, folder, "raw_trecho").checked("raw_trecho", keep_raw=True)
    bad = legs.filter(F.col(rule_flag("invalid_sequence")))
    return bad.groupBy(F.col("`raw:sequencia_trecho`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


# ---- per-rule summaries -------------------------------------------------------------

def rule_counts(silver: SilverLayer, tables: Iterable[str] = LOAD_TABLES, orphans: bool = True) -> DataFrame:
    """Violating raw rows per (table, rule); a row breaking several rules counts
    under each.  With ``orphans`` child rows without a trip count under 'orphan'."""
    parts = []
    for table in tables:
        rules = silver.rules(table)
        if table == "raw_viagem":
            scoped = silver.checked(table)
            aggs = [F.count(F.when(F.col(rule_flag(r)), F.lit(1))).alias(f"{r}:rows") for r in rules]
        else:
            checked = silver.child_checked(table)
            in_scope = ~F.col(ORPHAN)
            aggs = [F.count(F.when(in_scope & F.col(rule_flag(r)), F.lit(1))).alias(f"{r}:rows")
                    for r in rules]
            if orphans:
                aggs.append(F.count(F.when(F.col(ORPHAN), F.lit(1))).alias(f"{ORPHAN_RULE}:rows"))
                rules = rules + [ORPHAN_RULE]
            scoped = checked
        one = scoped.agg(*aggs)
        parts.append(_unpivot(one, [({"table": table, "rule": r}, f"{r}:") for r in rules], ["rows"]))
    return _union(parts).filter(F.col("rows") > 0)


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All integrity and parse checks: violating rows per table and rule, orphans included."""
    silver = layer(spark, folder).store_trip_keys()
    report = rule_counts(silver)
    return TableStore(spark).write(report, "audit_data_quality")


def quarantine_rows(silver: SilverLayer, tables: Iterable[str] = LOAD_TABLES) -> DataFrame:
    """Every quarantined raw row: table, id_viagem (as given), sorted rule names
    and the full raw row as JSON."""
    parts = []
    for table in tables:
        q = silver.quarantine(table, keep_raw=True)
        raw_cols = [F.col(f"`raw:{c}`").alias(c) for c in RAW_COLUMNS[table]]
        parts.append(q.select("table", "id_viagem", "rules", F.to_json(F.struct(*raw_cols), {"ignoreNullFields": "false"}).alias("raw_row")))
    return _union(parts)


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The load's quarantine: each diverted raw row with the rules it breaks."""
    stored = TableStore(spark).write(quarantine_rows(layer(spark, folder).store_trip_keys()), "quarantine")
    return stored.select("table", "id_viagem", "rules")


# ---- keys ------------------------------------------------------------------------------

def duplicate_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids held by more than one raw trip row, and whether those rows are identical."""
    raw = read_raw(spark, folder, ("raw_viagem",))["raw_viagem"]
    whole_row = F.struct(*[F.coalesce(F.col(c), F.lit("")) for c in RAW_COLUMNS["raw_viagem"]])
    rows = raw.select(collated_key(TRIP_ID).alias(KEY), F.col(TRIP_ID).alias("id"), whole_row.alias("__row"))
    repeated = rows.join(repeated_ids(raw), KEY, "left_semi")
    out = repeated.groupBy(KEY).agg(
        F.min("id").alias("id_viagem"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("__row").alias("__variants"))
    return out.select("id_viagem", "rows", (F.col("__variants") == 1).alias("identical"))


def duplicate_leg_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """(trip, leg number) pairs held by more than one non-orphan leg."""
    legs = layer(spark, folder, "raw_trecho").checked("raw_trecho")
    numbered = legs.filter(F.col("sequencia_trecho").isNotNull())
    out = numbered.groupBy(KEY, "sequencia_trecho").agg(
        F.min(RAW_ID).alias("id_viagem"), F.count(F.lit(1)).alias("rows"))
    return out.filter(F.col("rows") > 1).select("id_viagem", "sequencia_trecho", "rows")


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose trip id matches no silver trip, per table and id."""
    silver = layer(spark, folder)
    parts = []
    for table in CHILD_TABLES:
        orphans = silver.child_checked(table).filter(F.col(ORPHAN))
        parts.append(orphans.groupBy(KEY).agg(
            F.min(F.rtrim(RAW_ID)).alias("id_viagem"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), "id_viagem", "rows"))
    return _union(parts)


# ---- raw profiles ------------------------------------------------------------------------

RAW_PROFILE_TABLES = LOAD_TABLES + ("raw_viagem_delta",)


def empty_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose required columns (trip ids, parent agency, payment type) are empty."""
    required = {
        "raw_viagem": [TRIP_ID, "nome_do_orgao_superior"],
        "raw_trecho": [TRIP_ID],
        "raw_passagem": [TRIP_ID],
        "raw_pagamento": [TRIP_ID, "tipo_de_pagamento"],
    }
    raw = read_raw(spark, folder, required)
    parts = []
    for table, cols in required.items():
        one = raw[table].agg(*[F.count(F.when(is_empty(c), F.lit(1))).alias(f"{c}:rows") for c in cols])
        parts.append(_unpivot(one, [({"table": table, "column": c}, f"{c}:") for c in cols], ["rows"]))
    return _union(parts)


def exact_duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct rows, rows repeated and extra copies (null equals '')."""
    raw = read_raw(spark, folder, RAW_PROFILE_TABLES)
    parts = []
    for table, df in raw.items():
        copies = df.groupBy(*[F.coalesce(F.col(c), F.lit("")) for c in df.columns]).agg(
            F.count(F.lit(1)).alias("__n"))
        parts.append(copies.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("__n") > 1, F.lit(1))).alias("repeated_groups"),
        ).select(F.lit(table).alias("table"), "total_rows", "distinct_rows", "repeated_groups",
                 (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies")))
    return _union(parts)


def blank_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty strings and blank-only values of every raw column."""
    raw = read_raw(spark, folder, RAW_PROFILE_TABLES)
    parts = []
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        entries = []
        for i, c in enumerate(df.columns):
            p = f"c{i}_"
            col = F.col(c)
            aggs += [F.count(F.when(col.isNull(), F.lit(1))).alias(p + "nulls"),
                     F.count(F.when(col == "", F.lit(1))).alias(p + "empties"),
                     F.count(F.when((col != "") & (F.trim(col) == ""), F.lit(1))).alias(p + "blanks")]
            entries.append(({"table": table, "column": c}, p))
        part = _unpivot(df.agg(*aggs), entries, ["nulls", "empties", "blanks"], shared=("__rows",))
        parts.append(part.select(
            "table", "column", F.col("__rows").alias("rows"), "nulls", "empties", "blanks",
            (F.col("__rows") - F.col("nulls") - F.col("empties") - F.col("blanks")).alias("filled")))
    return _union(parts)


def agency_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How agency names are spelled: label, distinct spellings and rows per collated name."""
    raw = read_raw(spark, folder, ("raw_viagem", "raw_pagamento"))
    parts = []
    for table, column in (("raw_viagem", "nome_do_orgao_superior"), ("raw_pagamento", "nome_do_orgao_pagador")):
        names = raw[table].select(F.coalesce(F.col(column), F.lit("")).alias("__s"))
        per_spelling = names.groupBy(collated_key("__s").alias("__k"), "__s").agg(F.count(F.lit(1)).alias("__n"))
        parts.append(per_spelling.groupBy("__k").agg(
            F.min("__s").alias("label"), F.count(F.lit(1)).alias("spellings"), F.sum("__n").alias("rows"))
            .select(F.lit(column).alias("column"), "label", "spellings", "rows"))
    return _union(parts)
