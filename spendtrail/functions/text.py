"""Text comparison and blank handling as native Column expressions.

Keys in this data compare *collated*: case, accents and trailing blanks are
ignored (``'Órgão Alfa '`` equals ``'ORGAO ALFA'``).  Instead of an ICU collation,
which plans as a sort-based aggregate and compares slowly, the collation is
materialised as a plain binary key: accents folded by ``translate``, then
upper-cased and right-trimmed.  Binary keys keep hash aggregation, hash joins
and whole-stage codegen available.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_folding() -> tuple[str, str]:
    """Map every precomposed Latin letter (U+00C0..U+024F) to its base letter.

    Built from the Unicode decomposition of each character, so it covers Latin-1
    and Latin Extended-A/B without a hand-written table.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_folding()


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: str | Column) -> Column:
    """Text as stored in silver tables: unchanged, with null read as ''."""
    return F.coalesce(as_col(c), F.lit(""))


def collated_key(c: str | Column) -> Column:
    """Binary key under which two spellings compare equal when they differ only
    in case, accents or trailing blanks.  Null reads as ''."""
    return F.upper(F.translate(F.rtrim(text_or_empty(c)), ACCENTED, UNACCENTED))


def blank_to_null(c: str | Column) -> Column:
    """Trim blanks (spaces, not tabs); an empty result becomes null."""
    return F.nullif(F.trim(as_col(c)), F.lit(""))


def is_empty(c: str | Column) -> Column:
    """True when the value is null, '' or only blanks."""
    return blank_to_null(c).isNull()


def text_length(c: str | Column) -> Column:
    """Length in characters, trailing blanks not counted."""
    return F.length(F.rtrim(as_col(c)))
