"""Record quality: which cohort lines are not counted, and why.

Every cohort line gets the first reason that applies, in screening order:
hispanic, race, month, age (field empty or not all ASCII digits), state
(abbreviation not in the crosswalk), county (code not three digits) and
off_spine (valid, but its county-month is not on the grid). Rejected lines
are written to a quarantine table so they can be inspected and re-fed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.sources.tables import MortalityInputs


def rejected_lines(inputs: MortalityInputs, drug_set: str) -> DataFrame:
    """Cohort lines that no panel counts, each once, with the reason."""
    classified = co.classify_cohort(pn.cohort_lines(inputs, drug_set), inputs.state_codes,
                                    pn.counties(inputs))
    return co.dedupe_lines(classified.where(F.col("reason").isNotNull()))


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected lines as a parquet table partitioned by reason; read it back."""
    spark = rejected.sparkSession
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def quality_report(inputs: MortalityInputs, drug_set: str, quarantine_path: str) -> DataFrame:
    """Rejected cohort lines per year and reason, counted from the quarantine."""
    stored = quarantine(rejected_lines(inputs, drug_set), quarantine_path)
    return stored.groupBy("year", "reason").agg(F.count(F.lit(1)).alias("lines"))
