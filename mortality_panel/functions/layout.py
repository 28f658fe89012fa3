"""Fixed-width layout of a multiple-cause death record.

Positions are 1-based character positions with a length, as Spark's
``substring`` takes them. The layout is data, so a file year with a shifted
layout can pass its own mapping to :func:`parse_fields`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field name -> (1-based start, length) in the death record.
RECORD_LAYOUT: Mapping[str, tuple[int, int]] = {
    "state_abbr": (33, 2),
    "county_code": (35, 3),
    "edu89": (61, 2),
    "edu03": (63, 1),
    "month": (65, 2),
    "sex": (69, 1),
    "age": (79, 2),
    "underlying": (146, 4),
    "contributing": (150, 294),
    "race": (450, 1),
    "hispanic": (488, 1),
}

FIELD_ORDER = tuple(RECORD_LAYOUT)


def field(name: str, line: str | Column = "line",
          layout: Mapping[str, tuple[int, int]] = RECORD_LAYOUT) -> Column:
    """The raw text of one field, untrimmed.

    ``substring`` counts characters, so a multi-byte character is one
    position, and a field past the end of a short line is the part that
    exists (possibly empty), never null.
    """
    pos, length = layout[name]
    col = F.col(line) if isinstance(line, str) else line
    return F.substring(col, pos, length)


def parse_fields(df: DataFrame, keep: list[str] | tuple[str, ...] = ("file_name", "line_no", "year"),
                 fields: list[str] | tuple[str, ...] = FIELD_ORDER,
                 layout: Mapping[str, tuple[int, int]] = RECORD_LAYOUT) -> DataFrame:
    """Cut the ``line`` column into raw fields with one projection."""
    return df.select(*keep, *[field(f, layout=layout).alias(f) for f in fields])
