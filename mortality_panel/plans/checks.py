"""Laws every panel must satisfy, checked with Spark aggregates.

Each law yields a number of violations; a correct build has 0 everywhere.
The checks read the panels once each and reduce them to one row per law, so
they cost a few aggregates over tables the size of the grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.keys import PANEL_KEYS
from mortality_panel.functions.recodes import EDUCATION_LABELS, column_name
from mortality_panel.plans import panel as pn
from mortality_panel.plans import spec as sp
from mortality_panel.sources.tables import MortalityInputs

LAWS = ("unique_keys", "row_count", "null_counts", "sex_sum", "exclusive_partition",
        "age_le_total", "edu_le_total", "race_sex_shared")
SHARED_RACE_SEX = ("asian_female", "asian_male", "black_female", "black_male", "hisp_female",
                   "hisp_male", "white_female", "white_male")


def _sum(cols: list[str]) -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def _age_columns(spec: sp.PanelSpec) -> list[str]:
    return [c for c in spec.count_columns if c.startswith("age_")]


def panel_law_counts(panel: DataFrame, spec: sp.PanelSpec, expected_rows: int) -> DataFrame:
    """Violations of the single-panel laws, as one row of counts."""
    total = F.col(spec.total)
    counts = spec.count_columns
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in counts])
    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(nulls).alias("null_counts"),
        F.count_if(_sum(_age_columns(spec)) > total).alias("age_le_total"),
    ]
    if spec.sex_and_education:
        aggs.append(F.count_if(_sum(["female", "male", "na"]) != total).alias("sex_sum"))
        edu = [column_name(x) for x in EDUCATION_LABELS]
        aggs.append(F.count_if(_sum(edu) > total).alias("edu_le_total"))
    if "other" in counts:
        parts = ["hispanic", "white", "black", "asian", "other"]
        aggs.append(F.count_if(_sum(parts) != total).alias("exclusive_partition"))
    one = panel.agg(*aggs)
    return one.withColumn("row_count", (F.col("_rows") != F.lit(expected_rows)).cast("long"))


def repeated_keys(panel: DataFrame) -> DataFrame:
    """Number of (fips, year, month) keys that occur more than once."""
    return panel.groupBy(*PANEL_KEYS).count().where(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("unique_keys"))


def race_sex_mismatches(benzo: DataFrame, exclusive: DataFrame) -> DataFrame:
    """Rows whose eight shared race x sex columns differ between the two benzo panels."""
    left = benzo.select(*PANEL_KEYS, *[F.col(c).alias(f"l_{c}") for c in SHARED_RACE_SEX])
    right = exclusive.select(*PANEL_KEYS, *[F.col(c).alias(f"r_{c}") for c in SHARED_RACE_SEX])
    joined = left.join(right, list(PANEL_KEYS), "full")
    differs = reduce(lambda a, b: a | b, [~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
                                          for c in SHARED_RACE_SEX])
    return joined.agg(F.count_if(differs).alias("race_sex_shared"))


def check_panels(inputs: MortalityInputs, fail: bool = True) -> DataFrame:
    """One row per law with its number of violations over the four panels.

    The laws are evaluated at once, a row each; with ``fail`` a violation raises,
    so a job stops before it publishes broken panels.
    """
    specs = [sp.OPIOID_COUNTY_MONTH, sp.OPIOID_RATE, sp.BENZO, sp.BENZO_EXCLUSIVE]
    panels = pn.build_panels(inputs, specs)
    expected = pn.counties(inputs).count() * len(inputs.years) * 12

    per_law: dict[str, list[DataFrame]] = {law: [] for law in LAWS}
    for s, df in panels.items():
        counts = panel_law_counts(df, s, expected)
        for law in LAWS:
            if law in counts.columns:
                per_law[law].append(counts.select(F.col(law).cast("long").alias("violations")))
        per_law["unique_keys"].append(repeated_keys(df).select(
            F.col("unique_keys").cast("long").alias("violations")))
    per_law["race_sex_shared"].append(
        race_sex_mismatches(panels[sp.BENZO], panels[sp.BENZO_EXCLUSIVE])
        .select(F.col("race_sex_shared").cast("long").alias("violations")))

    rows = []
    for law in LAWS:
        parts = reduce(DataFrame.unionAll, per_law[law])
        rows.append(parts.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long")
                              .alias("violations")).select(F.lit(law).alias("law"), "violations"))
    result = reduce(DataFrame.unionAll, rows)
    found = result.collect()
    broken = [f"{r['law']} ({r['violations']})" for r in found if r["violations"]]
    if fail and broken:
        raise ValueError("panel laws violated: " + ", ".join(broken))
    return result.sparkSession.createDataFrame(found, result.schema)
