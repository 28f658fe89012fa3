"""Cross-tabulation of screened records: one count column per declared label.

All groups of a panel are counted in one ``groupBy(...).agg(count_if ...)``,
so Spark runs a single partial (map-side) aggregate, one shuffle of at most
one row per key and task, and a final aggregate. A hot county is therefore
pre-aggregated before it is shuffled. Labels are declared, never discovered
from the data, so every column exists in every year and absent labels count 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions import recodes
from mortality_panel.functions.keys import PANEL_KEYS, fips_bymonth


@dataclass(frozen=True)
class CountGroup:
    """A recode and the labels that get a count column, in column order."""

    name: str
    label: Callable[[], Column]
    labels: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(recodes.column_name(x) for x in self.labels)


HISPANIC = CountGroup("hispanic_group", recodes.hispanic_label, recodes.HISPANIC_LABELS)
RACE = CountGroup("race_group", recodes.race_label, recodes.RACE_LABELS)
RACE_EXCLUSIVE = CountGroup("race_group", recodes.race_exclusive_label,
                            recodes.RACE_EXCLUSIVE_LABELS)
SEX = CountGroup("sex_group", recodes.sex_label, recodes.SEX_LABELS)
RACE_SEX = CountGroup("race_sex_group", recodes.race_sex_label, recodes.RACE_SEX_LABELS)
RACE_SEX_EXCLUSIVE = CountGroup("race_sex_group", recodes.race_sex_exclusive_label,
                                recodes.RACE_SEX_EXCLUSIVE_LABELS)
EDUCATION = CountGroup("education_group", recodes.education_label, recodes.EDUCATION_LABELS)


def age_group(unknown_label: str = recodes.AGE_UNKNOWN) -> CountGroup:
    return CountGroup("age_group", lambda: recodes.age_label(unknown_label),
                      recodes.age_labels(unknown_label))


AGE = age_group()


def count_columns(groups: Sequence[CountGroup], total: str | None = None) -> list[str]:
    cols = [total] if total else []
    for g in groups:
        cols.extend(g.columns)
    return cols


def crosstab(records: DataFrame, groups: Sequence[CountGroup], total: str | None = None,
             keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Count records per key in the total and in every label of every group."""
    labelled = records.select(*keys, *[g.label().alias(f"_{i}") for i, g in enumerate(groups)])
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    for i, g in enumerate(groups):
        for label in g.labels:
            aggs.append(F.count_if(F.col(f"_{i}") == F.lit(label)).alias(recodes.column_name(label)))
    return labelled.groupBy(*keys).agg(*aggs)


def county_month_crosstab(records: DataFrame, groups: Sequence[CountGroup],
                          total: str | None = None) -> DataFrame:
    """:func:`crosstab` per county-month, with the ``fips_bymonth`` key."""
    counts = crosstab(records, groups, total)
    return counts.select(*PANEL_KEYS, fips_bymonth().alias("fips_bymonth"),
                         *count_columns(groups, total))


def label_records(records: DataFrame, group: CountGroup) -> DataFrame:
    """Each record with its label of one group (NULL when no rule fits)."""
    return records.select("file_name", "line_no", group.label().alias(group.name))
