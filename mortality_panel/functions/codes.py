"""ICD-10 cause tests and digit screens as native Spark expressions.

A code set is small (tens of codes), so it is folded into the plan as one
regular expression: an alternation of the codes, each quoted as a literal.
``rlike`` finds a match anywhere (an unanchored substring search), is
case-sensitive, and takes the field's substring once per row, where a chain
of ``contains`` tests would cut the field again for every code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"


def validate_codes(codes: Iterable[str], name: str = "code set") -> tuple[str, ...]:
    """Return the codes as a sorted tuple; reject an empty set or a blank code.

    An empty pattern would match every record, so neither may reach a filter.
    """
    given = list(codes)
    if not given:
        raise ValueError(f"{name} has no codes")
    for code in given:
        if code is None or code.strip() == "":
            raise ValueError(f"{name} contains a blank code")
    return tuple(sorted(set(given)))


def _quote(ch: str) -> str:
    if ch.isascii():
        return ch if ch.isalnum() else "\\" + ch
    return "\\x{%x}" % ord(ch)


def literal_pattern(code: str) -> str:
    """A Java regex matching ``code`` literally.

    ASCII letters and digits stand for themselves, other ASCII characters are
    escaped with a backslash and any other character is written by code point.
    """
    return "".join(_quote(ch) for ch in code)


def codes_pattern(codes: Iterable[str]) -> str:
    """Alternation of the codes as literals (never empty)."""
    return "|".join(literal_pattern(c) for c in validate_codes(codes))


def contains_any(col: Column, codes: Iterable[str]) -> Column:
    """True when ``col`` contains any of ``codes`` as a literal substring."""
    return col.rlike(codes_pattern(codes))


def is_digits(col: Column, length: int | None = None) -> Column:
    """Non-empty and made only of ASCII digits 0-9.

    ``translate`` deletes the ten digits; anything left (space, sign, another
    script's digit, a carriage return) fails. No regex ``$`` subtleties.
    """
    ok = (F.length(col) > 0) & (F.translate(col, DIGITS, "") == F.lit(""))
    if length is not None:
        ok = ok & (F.length(col) == length)
    return ok


def to_int(col: Column) -> Column:
    """Integer value of an already screened digit string."""
    return col.try_cast("int")
