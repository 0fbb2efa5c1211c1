"""The silver layer: typed, validated trips, tickets, payments and legs.

Rules (what the load guarantees):

* trip ids and labels compare collated (case, accents, trailing blanks ignored);
* a trip whose id occurs in more than one raw row is quarantined whole, as is
  any trip with an invalid amount or date, a negative per-diem amount or an
  over-wide text;
* a child row (leg, ticket, payment) whose id matches no silver trip is an
  orphan: dropped without being checked;
* other child rows are quarantined for invalid values, negative amounts,
  over-wide texts and, for legs, for sharing (trip, leg number) with another leg;
* everything else is kept, one silver row per raw row, texts unchanged with null
  read as '', surrogate keys numbering rows in order of their other columns.

Plans are lazy.  Repeated trip ids come from an aggregation over the id column
alone (the scan reads one column); the anti/semi joins that apply them let
adaptive execution broadcast the small side once its real size is known and
split skewed trip ids otherwise.  Child rows are joined as they came and parsed
afterwards: parsed values and flags next to the raw text would double what is
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key
from spendtrail.operators.keys import with_surrogate_key
from spendtrail.operators.validate import KEY, RAW_ID, ROW_OK, rule_flag, rules_of, typed_rows
from spendtrail.schemas import CHILD_TABLES, LEGS, RULES, SPECS, TRIP_ID, TRIPS
from spendtrail.session import scratch_path, stored, tune_for_validation

ORPHAN = "_orphan"
TRIP_OUTPUT = TRIPS.names + ["valor_total", "duracao_dias"]


def trip_total(diarias: Column, passagens: Column, devolucao: Column, outros: Column) -> Column:
    """Per diems + fares - refund + other costs, blanks counted as 0."""
    z = F.lit(0).cast("decimal(10,2)")
    return (F.coalesce(diarias, z) + F.coalesce(passagens, z) - F.coalesce(devolucao, z)
            + F.coalesce(outros, z)).cast("decimal(12,2)")


def with_trip_totals(trips: DataFrame) -> DataFrame:
    """Add ``valor_total`` and ``duracao_dias`` (end minus start in days, may be negative)."""
    return trips.select(
        "*",
        trip_total(F.col("valor_diarias"), F.col("valor_passagens"), F.col("valor_devolucao"),
                   F.col("valor_outros_gastos")).alias("valor_total"),
        F.datediff("data_fim", "data_inicio").cast("int").alias("duracao_dias"),
    )


def repeated_ids(raw_trips: DataFrame) -> DataFrame:
    """Collated trip ids held by more than one raw trip row (column ``_k``)."""
    return (raw_trips.select(collated_key(TRIP_ID).alias(KEY))
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(KEY))


def silver_trip_rows(raw_trips: DataFrame) -> DataFrame:
    """Silver trips (with ``_k``) from raw trip rows."""
    clean = typed_rows(raw_trips, TRIPS).filter(F.col(ROW_OK))
    kept = clean.join(repeated_ids(raw_trips), KEY, "left_anti")
    return with_trip_totals(kept.select(KEY, *TRIPS.names))


def sorted_rules(flags: Mapping[str, Column]) -> Column:
    """Names of the rules whose flag is set, sorted, as an array."""
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in sorted(flags)]))


class SilverLayer:
    """Builds the four silver tables and their checks from raw DataFrames.

    ``raw`` maps raw table names to DataFrames with the export's all-text
    columns.  Every property is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, raw: Mapping[str, DataFrame], trips: DataFrame | None = None, reuse: bool = False):
        self.raw = raw
        self._trips_override = trips
        self.reuse = reuse
        self._checked: dict[str, DataFrame] = {}
        tune_for_validation(getattr(raw, "spark", None) or next(iter(raw.values())).sparkSession)

    @staticmethod
    def _stored(df: DataFrame, name: str) -> DataFrame:
        return stored(df, scratch_path(df.sparkSession, name))

    def _shared(self, table: str, build) -> DataFrame:
        """With ``reuse``, build a table's checked frame once and write it to the
        shared scratch folder, so silver rows, quarantine and counts share one pass
        over the raw rows, each reading only the columns it needs.  Raw text is kept
        for the rows that break a rule; the others are never shown as they came."""
        if table not in self._checked:
            checked = build(True)
            shown = ~F.col(ROW_OK) & (~F.col(ORPHAN) if ORPHAN in checked.columns else F.lit(True))
            raw = {c: F.when(shown, F.col(f"`{c}`")) for c in checked.columns if c.startswith("raw:")}
            self._checked[table] = self._stored(checked.withColumns(raw), f"checked-{table}")
        return self._checked[table]

    # ---- trips -------------------------------------------------------------
    def _few(self, df: DataFrame, name: str) -> DataFrame:
        """Exceptions, which are few as a rule.  With ``reuse`` they are stored first:
        once their size is known, the rows joined to them need not be shuffled."""
        return self._stored(df, name) if self.reuse else df

    @cached_property
    def repeated_trip_ids(self) -> DataFrame:
        return self._few(repeated_ids(self.raw["raw_viagem"]), "repeated-ids")

    @cached_property
    def trips(self) -> DataFrame:
        """Silver trips with ``_k``; one row per kept raw trip row."""
        if self._trips_override is not None:
            return self._trips_override
        if self.reuse:
            kept = self.trips_checked().filter(F.col(ROW_OK))
            return with_trip_totals(kept.select(KEY, *TRIPS.names))
        return silver_trip_rows(self.raw["raw_viagem"])

    @cached_property
    def trip_keys(self) -> DataFrame:
        """The silver trips' collated ids.  With ``reuse`` they are stored by
        themselves, unless whole trips already are."""
        if self.reuse and self._trips_override is None and TRIPS.raw_table not in self._checked:
            return self._stored(silver_trip_rows(self.raw[TRIPS.raw_table]).select(KEY), "trip-keys")
        return self.trips.select(KEY)

    def store_trip_keys(self) -> SilverLayer:
        """Work the silver trips' ids out once for all child tables."""
        self.trip_keys = self._stored(self.trip_keys, "trip-keys")
        return self

    def trips_checked(self, keep_raw: bool = False) -> DataFrame:
        """Every raw trip row with all rule flags, ``repeated_id`` included."""
        if self.reuse:
            return self._shared(TRIPS.raw_table, self._trips_checked)
        return self._trips_checked(keep_raw)

    def _trips_checked(self, keep_raw: bool) -> DataFrame:
        rep = self.repeated_trip_ids.select(KEY, F.lit(True).alias("_rep"))
        typed = typed_rows(self.raw["raw_viagem"], TRIPS, keep_raw=keep_raw)
        flagged = typed.join(rep, KEY, "left")
        repeated = F.coalesce(F.col("_rep"), F.lit(False))
        return (flagged.withColumn(rule_flag("repeated_id"), repeated)
                .withColumn(ROW_OK, F.col(ROW_OK) & ~repeated).drop("_rep"))

    # ---- children ----------------------------------------------------------
    def child_checked(self, table: str, keep_raw: bool = False) -> DataFrame:
        """Every raw row of a child table with ``_orphan`` and all rule flags
        (for legs, ``repeated_sequence`` among non-orphan rows)."""
        if self.reuse:
            return self._shared(table, lambda keep: self._child_checked(table, keep))
        return self._child_checked(table, keep_raw)

    def _child_checked(self, table: str, keep_raw: bool) -> DataFrame:
        rows = self._with_orphans(self.raw[table].withColumn(KEY, collated_key(TRIP_ID)), table).drop(KEY)
        checked = typed_rows(rows, SPECS[table], keep_raw, also=(ORPHAN,))
        if table == LEGS.raw_table:
            checked = self._flag_repeated_sequences(checked)
        return checked

    def _with_orphans(self, rows: DataFrame, table: str) -> DataFrame:
        """Flag the rows whose ``_k`` matches no silver trip.

        Once whole trips are stored, the ids without a trip are found first, by ids
        alone.  They are few as a rule, and then whole rows need not be shuffled."""
        if TRIPS.raw_table in self._checked:
            strays = self._few(rows.select(KEY).distinct().join(self.trip_keys, KEY, "left_anti"), f"strays-{table}")
            found = rows.join(strays.select(KEY, F.lit(True).alias("_stray")), KEY, "left")
            return found.withColumn(ORPHAN, F.col("_stray").isNotNull()).drop("_stray")
        keys = self.trip_keys.select(KEY, F.lit(True).alias("_has_trip"))
        return rows.join(keys, KEY, "left").withColumn(ORPHAN, F.col("_has_trip").isNull()).drop("_has_trip")

    def _flag_repeated_sequences(self, legs: DataFrame) -> DataFrame:
        seq = "sequencia_trecho"
        pairs = (typed_rows(self.raw[LEGS.raw_table], LEGS).filter(F.col(seq).isNotNull())
                 .groupBy(KEY, seq).agg(F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > 1).select(KEY, seq, F.lit(True).alias("_dup")))
        flagged = legs.join(self._few(pairs, "repeated-legs"), [KEY, seq], "left")
        dup = F.col("_dup").isNotNull() & ~F.col(ORPHAN)  # legs that share a number share their trip
        return (flagged.withColumn(rule_flag("repeated_sequence"), dup)
                .withColumn(ROW_OK, F.col(ROW_OK) & ~dup).drop("_dup"))

    def child(self, table: str) -> DataFrame:
        """Silver rows of a child table (with ``_k``), without surrogate keys."""
        spec = SPECS[table]
        if table == LEGS.raw_table or self.reuse:
            kept = self.child_checked(table).filter(~F.col(ORPHAN) & F.col(ROW_OK))
            return kept.select(KEY, *spec.names)
        clean = typed_rows(self.raw[table], spec).filter(F.col(ROW_OK))
        return clean.join(self.trip_keys, KEY, "left_semi").select(KEY, *spec.names)

    def checked_alone(self, table: str) -> DataFrame:
        """Every row of a child table, orphans too, with ``_k`` and ``_row_ok``,
        which here ignores repeated leg numbers: for totals by trip, which find
        their trip in one join."""
        return typed_rows(self.raw[table], SPECS[table]).select(KEY, *SPECS[table].names, ROW_OK)

    @property
    def payments(self) -> DataFrame:
        return self.child("raw_pagamento")

    @property
    def tickets(self) -> DataFrame:
        return self.child("raw_passagem")

    @property
    def legs(self) -> DataFrame:
        return self.child("raw_trecho")

    def keyed(self, table: str) -> DataFrame:
        """Silver child table with its dense surrogate key (stored).  ``_k`` is made
        again from the trip id afterwards rather than moved and stored with the rows."""
        spec = SPECS[table]
        rows = self.child(table).select(*spec.names)
        numbered = with_surrogate_key(rows, spec.surrogate_key, order=spec.names, is_stored=self.reuse)
        return numbered.withColumn(KEY, collated_key("id_viagem"))

    # ---- published shapes --------------------------------------------------
    def table(self, silver_name: str) -> DataFrame:
        """A silver table exactly as published (published columns only)."""
        if silver_name == TRIPS.table:
            return self.trips.select(*TRIP_OUTPUT)
        spec = next(s for s in SPECS.values() if s.table == silver_name)
        return self.keyed(spec.raw_table).select(spec.surrogate_key, *spec.names)

    # ---- quality -------------------------------------------------------------
    def checked(self, table: str, keep_raw: bool = False) -> DataFrame:
        """Rows in the scope of the checks: all trips, non-orphan child rows."""
        if table == TRIPS.raw_table:
            return self.trips_checked(keep_raw)
        return self.child_checked(table, keep_raw).filter(~F.col(ORPHAN))

    @staticmethod
    def rules(table: str) -> list[str]:
        names = rules_of(SPECS[table])
        if table == TRIPS.raw_table:
            names.append("repeated_id")
        if table == LEGS.raw_table:
            names.append("repeated_sequence")
        return [r for r in RULES if r in names]

    def quarantine(self, table: str, keep_raw: bool = False) -> DataFrame:
        """Rows diverted by a check: ``table``, ``id_viagem`` (as given),
        ``rules`` (sorted names), and with ``keep_raw`` the full raw row."""
        rows = self.checked(table, keep_raw).filter(~F.col(ROW_OK))
        flags = {r: F.col(rule_flag(r)) for r in self.rules(table)}
        extra = [c for c in rows.columns if c.startswith("raw:")] if keep_raw else []
        return rows.select(F.lit(table).alias("table"), F.col(RAW_ID).alias("id_viagem"),
                           sorted_rules(flags).alias("rules"), *[F.col(f"`{c}`") for c in extra])


__all__ = ["SilverLayer", "CHILD_TABLES", "TRIP_OUTPUT", "KEY", "RAW_ID", "ORPHAN",
           "with_trip_totals", "trip_total", "silver_trip_rows", "repeated_ids", "sorted_rules"]
