"""Row-level checks of the silver load.

``typed_rows`` parses one raw table into its silver columns and, in the same
projection, evaluates every row-level rule of its spec: a flag per
(rule, raw column) and a flag per rule.  Parsing, width and sign checks are all
native expressions, so a table is typed and checked in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parse import PARSERS
from spendtrail.functions.text import collated_key, is_empty, text_length, text_or_empty
from spendtrail.schemas import TRIP_ID, SilverSpec

RULE_OF_KIND = {"amount": "invalid_amount", "date": "invalid_date", "sequence": "invalid_sequence"}
ROW_RULES = ("invalid_amount", "invalid_date", "invalid_sequence", "negative_amount", "too_long")

KEY = "_k"          # collated trip id
RAW_ID = "_raw_id"  # trip id as given
ROW_OK = "_row_ok"  # passes every row-level rule


@dataclass(frozen=True)
class ColumnCheck:
    rule: str
    column: str
    width: int | None = None

    @property
    def flag(self) -> str:
        return f"_bad__{self.rule}__{self.column}"


def column_checks(spec: SilverSpec) -> list[ColumnCheck]:
    """Every (rule, raw column) pair the spec checks row by row."""
    checks = []
    for f in spec.fields:
        if f.kind in RULE_OF_KIND:
            checks.append(ColumnCheck(RULE_OF_KIND[f.kind], f.source))
        if f.non_negative:
            checks.append(ColumnCheck("negative_amount", f.source))
        if f.width:
            checks.append(ColumnCheck("too_long", f.source, f.width))
    return checks


def rule_flag(rule: str) -> str:
    return f"_rule__{rule}"


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _value(name: str) -> str:
    return f"_value__{name}"


@lru_cache(maxsize=None)
def _projection(spec: SilverSpec, raw_columns: tuple[str, ...] | None) -> tuple[dict[str, Column], list[Column], list[Column]]:
    """The typed-and-flagged projection of a spec, built once per process (the
    expressions are unresolved, so every DataFrame can reuse them).

    Parsed values come first, by themselves: each is used by several flags, which
    would parse the text again."""
    values: dict[str, Column] = {}
    out: list[Column] = [collated_key(TRIP_ID).alias(KEY), F.col(TRIP_ID).alias(RAW_ID)]
    flags: dict[str, Column] = {}
    for f in spec.fields:
        if f.kind == "text":
            out.append(text_or_empty(f.source).alias(f.name))
        else:
            value = F.col(_value(f.name))
            values[_value(f.name)] = PARSERS[f.kind](f.source)[0]
            out.append(value.alias(f.name))
            flags[ColumnCheck(RULE_OF_KIND[f.kind], f.source).flag] = value.isNull() & ~is_empty(f.source)
        if f.non_negative:
            flags[ColumnCheck("negative_amount", f.source).flag] = F.coalesce(F.col(_value(f.name)) < 0, F.lit(False))
        if f.width:
            flags[ColumnCheck("too_long", f.source, f.width).flag] = F.coalesce(
                text_length(f.source) > F.lit(f.width), F.lit(False))
    out += [c.alias(name) for name, c in flags.items()]
    if raw_columns:
        out += [F.col(c).alias(f"raw:{c}") for c in raw_columns]
    checks = column_checks(spec)
    rules = [r for r in ROW_RULES if any(c.rule == r for c in checks)]
    per_rule = [_any([F.col(c.flag) for c in checks if c.rule == r]).alias(rule_flag(r)) for r in rules]
    ok = (~_any([F.col(c.flag) for c in checks])).alias(ROW_OK)
    return values, out, per_rule + [ok]


def typed_rows(raw: DataFrame, spec: SilverSpec, keep_raw: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns of every raw row plus its check flags.

    Output: ``_k`` (collated trip id), ``_raw_id``, the spec's silver columns
    (texts unchanged with null as '', parsed values null when blank or invalid),
    one boolean per (rule, raw column), one per rule, and ``_row_ok``.  With
    ``keep_raw`` the raw columns are kept under their own names, prefixed ``raw:``.
    Columns of ``also`` are no raw ones and stay as they are.
    """
    values, first, second = _projection(spec, tuple(c for c in raw.columns if c not in also) if keep_raw else None)
    return raw.withColumns(values).select(*first, *also).select("*", *second)


def rules_of(spec: SilverSpec) -> list[str]:
    """Row-level rules that apply to a spec."""
    checks = column_checks(spec)
    return [r for r in ROW_RULES if any(c.rule == r for c in checks)]
