"""Categorical recodes of screened death records.

Every recode is an ordered list of ``(condition, label)`` rules: the first rule
that holds gives the label and a record no rule fits gets NULL. Each function
returns a ``Column`` over the typed record columns produced by
:func:`mortality_panel.operators.cohort.screen_records` (``hispanic``, ``race``,
``age`` and ``month`` are integers; ``sex``, ``edu89`` and ``edu03`` are raw text).

The label lists below also fix the order of the count columns of the panels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race labels, ethnicity ignored (race codes 1, 2, 4), in column order.
RACE_LABELS = ("asian", "black", "white")
# Race labels among non-Hispanic records, with the catch-all group.
RACE_EXCLUSIVE_LABELS = ("asian", "black", "other", "white")
HISPANIC_LABELS = ("hispanic",)
SEX_LABELS = ("female", "male", "na")
# Race x sex groups with Hispanic people in their own groups.
RACE_SEX_LABELS = ("asian_female", "asian_male", "black_female", "black_male",
                   "hisp_female", "hisp_male", "white_female", "white_male")
RACE_SEX_EXCLUSIVE_LABELS = ("asian_female", "asian_male", "black_female", "black_male",
                             "hisp_female", "hisp_male", "other_female", "other_male",
                             "white_female", "white_male")
# Labels of age codes 1 to 12; the last one is the not-stated band.
AGE_BANDS = ("age_under1", "age_1-4", "age_5-14", "age_15-24", "age_25-34", "age_35-44",
             "age_45-54", "age_55-64", "age_65-74", "age_75-84", "age_85andover")
AGE_UNKNOWN = "age_unk"
AGE_NOT_STATED = "age_notstated"
# Education levels, lowest first, with the edu89 (1989 item) and edu03
# (2003 item) codes that map to each; compared as raw text.
EDUCATION_RULES = (
    ("edu_8th", ("00", "01", "02", "03", "04", "05", "06", "07", "08"), ("1",)),
    ("edu_high", ("09", "10", "11", "12"), ("2", "3")),
    ("edu_college", ("13", "14", "15", "16"), ("4", "5", "6")),
    ("edu_grad", ("17",), ("7", "8")),
    ("edu_unk", ("99",), ("9",)),
)
EDUCATION_LABELS = tuple(rule[0] for rule in EDUCATION_RULES)
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

# Race code -> race label, and the sex codes of the two sexed groups.
_RACE_CODES = ((1, "white"), (2, "black"), (4, "asian"))
_SEX_CODES = (("M", "male"), ("F", "female"))


def recode(rules: Sequence[tuple[Column, str]]) -> Column:
    """First matching ``(condition, label)`` wins; no match gives NULL."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def _is_hispanic() -> Column:
    return F.col("hispanic") <= 5


def hispanic_label() -> Column:
    """'hispanic' for Hispanic-origin codes 0-5."""
    return recode([(_is_hispanic(), "hispanic")])


def race_label() -> Column:
    """white / black / asian by race code; ethnicity ignored."""
    return recode([(F.col("race") == code, label) for code, label in _RACE_CODES])


def race_exclusive_label() -> Column:
    """Race groups of non-Hispanic records, any other race code 'other'."""
    non_hisp = F.col("hispanic") > 5
    rules = [(non_hisp & (F.col("race") == code), label) for code, label in _RACE_CODES]
    rules.append((non_hisp, "other"))
    return recode(rules)


def age_label(unknown_label: str = AGE_UNKNOWN) -> Column:
    """Age codes 1..12 to band labels; other codes NULL."""
    labels = F.array(*[F.lit(x) for x in (*AGE_BANDS, unknown_label)])
    return F.get(labels, F.col("age") - 1)


def age_labels(unknown_label: str = AGE_UNKNOWN) -> tuple[str, ...]:
    return (*AGE_BANDS, unknown_label)


def sex_label() -> Column:
    """'M' male, 'F' female, anything else na (never NULL)."""
    return recode([(F.col("sex") == code, label) for code, label in _SEX_CODES]
                  + [(F.lit(True), "na")])


def _race_sex_rules(exclusive: bool) -> list[tuple[Column, str]]:
    rules = [(_is_hispanic() & (F.col("sex") == code), f"hisp_{sex}") for code, sex in _SEX_CODES]
    for race_code, race in _RACE_CODES:
        for code, sex in _SEX_CODES:
            rules.append(((F.col("race") == race_code) & (F.col("sex") == code), f"{race}_{sex}"))
    if exclusive:
        known = F.col("race").isin([c for c, _ in _RACE_CODES])
        for code, sex in _SEX_CODES:
            rules.append(((F.col("hispanic") > 5) & ~known & (F.col("sex") == code), f"other_{sex}"))
    return rules


def race_sex_label() -> Column:
    """Race x sex with Hispanic people first; sex other than M/F gives NULL."""
    return recode(_race_sex_rules(exclusive=False))


def race_sex_exclusive_label() -> Column:
    """As :func:`race_sex_label`, plus other_male / other_female."""
    return recode(_race_sex_rules(exclusive=True))


def education_label() -> Column:
    """Merge the 1989 and 2003 education items into five levels.

    Either item may fire a rule; when they disagree the earlier (lower) rule
    wins. Blank items match nothing, so they are NULL, not 'edu_unk'.
    """
    return recode([(F.col("edu89").isin(list(e89)) | F.col("edu03").isin(list(e03)), label)
                   for label, e89, e03 in EDUCATION_RULES])


def month_name() -> Column:
    """Month codes 1..12 as lower-case English names; others NULL."""
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month") - 1)


def column_name(label: str) -> str:
    """Column name of a label: SQL-friendly, so 'age_1-4' becomes 'age_1_4'."""
    return label.replace("-", "_")
