"""Cohort selection and record screening.

A record is in a drug cohort when its underlying cause (characters 146-149)
contains an overdose code and its contributing-cause block (characters
150-443) mentions a code of the drug class, both as literal, case-sensitive
substrings. Several matching codes still make one record.

Screening keeps cohort records whose Hispanic-origin, race, month and age
fields are non-empty ASCII digits, whose state is in the crosswalk and whose
county code is three ASCII digits, and resolves ``fips``. There is no range
check: month 13 and age 00 pass here and are dropped later by the spine.
Education is never screened; blank education stays in every total.

All of this is row-local (filters and projections inside one codegen stage)
followed by a broadcast join to the 51-row crosswalk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.codes import contains_any, is_digits, to_int
from mortality_panel.functions.keys import fips
from mortality_panel.functions.layout import field

# Fields that must be numeric for a record to be counted, in screening order.
SCREENED_FIELDS = ("hispanic", "race", "month", "age")
# Typed columns of a screened record.
RECORD_COLUMNS = ("file_name", "line_no", "year", "state_abbr", "state_fips", "county_code",
                  "fips", "month", "sex", "age", "race", "hispanic", "edu89", "edu03")
# Rejection reasons, in the order they are tested.
REJECTION_REASONS = ("hispanic", "race", "month", "age", "state", "county", "off_spine")


def underlying_match(codes: Sequence[str]) -> Column:
    return contains_any(field("underlying"), codes)


def contributing_match(codes: Sequence[str]) -> Column:
    return contains_any(field("contributing"), codes)


def cause_flags(lines: DataFrame, underlying: Sequence[str], opioid: Sequence[str],
                benzo: Sequence[str]) -> DataFrame:
    """Flag each line for an overdose underlying cause and each drug class."""
    return lines.select("file_name", "line_no", "year",
                        underlying_match(underlying).alias("underlying_match"),
                        contributing_match(opioid).alias("opioid_match"),
                        contributing_match(benzo).alias("benzo_match"))


def select_cohort(lines: DataFrame, underlying: Sequence[str], drug: Sequence[str]) -> DataFrame:
    """Lines with an overdose underlying cause that mention the drug class."""
    return lines.where(underlying_match(underlying) & contributing_match(drug))


# Raw fields a screened record is made from.
RECORD_FIELDS = ("state_abbr", "county_code", "edu89", "edu03", "month", "sex", "age", "race",
                 "hispanic")


def raw_fields(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "year")) -> DataFrame:
    """The screened and demographic fields of each line, as raw text."""
    return lines.select(*keep, *[field(n).alias(n) for n in RECORD_FIELDS])


def numeric_screen() -> Column:
    """All screened fields are digits and the county code is three digits."""
    cond = is_digits(F.col("county_code"), 3)
    for name in SCREENED_FIELDS:
        cond = cond & is_digits(F.col(name))
    return cond


def screen_records(lines: DataFrame, state_codes: DataFrame,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Screen lines into typed records (copies not removed).

    ``keep`` names extra columns of ``lines`` to carry along (flags, times).
    """
    return screen_fields(raw_fields(lines, keep=("file_name", "line_no", "year", *keep)),
                         state_codes, keep)


def screen_fields(raw: DataFrame, state_codes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Screen raw fields (see :func:`raw_fields`) into typed records."""
    fields = raw.where(numeric_screen())
    states = state_codes.select("state_abbr", "state_fips")
    joined = fields.join(states, "state_abbr", "inner")
    typed = joined.select(
        "file_name", "line_no", "year", "state_abbr", "state_fips",
        to_int(F.col("county_code")).alias("county_code"),
        to_int(F.col("month")).alias("month"), "sex",
        to_int(F.col("age")).alias("age"), to_int(F.col("race")).alias("race"),
        to_int(F.col("hispanic")).alias("hispanic"), "edu89", "edu03", *keep)
    return typed.select(*RECORD_COLUMNS[:6], fips().alias("fips"), *RECORD_COLUMNS[7:], *keep)


def dedupe_lines(records: DataFrame) -> DataFrame:
    """Count each (file_name, line_no) once.

    Copies of a line are identical rows, and every column here is derived
    from the line, so removing repeated rows removes exactly the copies. That
    is a hash aggregate with no aggregate buffers (``first`` over strings
    would force a sort aggregate). The shuffle is hashed on the line
    identity, unique per line, so it stays even when one county or file
    holds a large share of the records.
    """
    return records.distinct()


def education_flags(records: DataFrame) -> DataFrame:
    """Whether each education item is numeric, and whether neither is."""
    e89 = is_digits(F.col("edu89"))
    e03 = is_digits(F.col("edu03"))
    return records.select("file_name", "line_no", e89.alias("edu89_numeric"),
                          e03.alias("edu03_numeric"), (~e89 & ~e03).alias("no_education"))


def on_spine(counties: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose (fips, year, month) is a county-month of the spine.

    A record's year is always an input year, so on-spine means a named county
    and a month 1-12; the county list is a small lookup (semi join).
    """
    valid_month = F.col("month").between(1, 12) & F.col("year").isNotNull()
    return records.where(valid_month).join(counties.select("fips"), "fips", "left_semi")


def classify_cohort(cohort: DataFrame, state_codes: DataFrame, counties: DataFrame) -> DataFrame:
    """Every cohort line with the first reason it is not counted (NULL if counted).

    ``counties`` is the panel county list. Columns: file_name, line_no, year,
    line, reason.
    """
    fields = raw_fields(cohort, keep=("file_name", "line_no", "year", "line"))
    states = state_codes.select("state_abbr", "state_fips")
    withstate = fields.join(states, "state_abbr", "left")
    county_ok = is_digits(F.col("county_code"), 3)
    resolved = withstate.withColumn(
        "fips", F.when(county_ok, F.col("state_fips") * 1000 + to_int(F.col("county_code"))))
    named = counties.select("fips", F.lit(True).alias("_named"))
    joined = resolved.join(named, "fips", "left")
    month = to_int(F.col("month"))
    listed = (F.col("_named").isNotNull() & month.between(1, 12) & F.col("year").isNotNull())
    reason = (F.when(~is_digits(F.col("hispanic")), "hispanic")
              .when(~is_digits(F.col("race")), "race")
              .when(~is_digits(F.col("month")), "month")
              .when(~is_digits(F.col("age")), "age")
              .when(F.col("state_fips").isNull(), "state")
              .when(~county_ok, "county")
              .when(~listed, "off_spine"))
    return joined.select("file_name", "line_no", "year", reason.alias("reason"), "line")
