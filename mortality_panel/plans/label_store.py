"""Stored labels of deaths, from which any cross-table is answered without the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions import recodes
from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.session import new_work_dir
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs

LABELS = ("state_fips", "year", "race_group", "sex_group", "age_group")


def store_labels(inputs: MortalityInputs, path: str) -> DataFrame:
    """Write the labels of every opioid death on the grid to ``path`` and read them back.

    Deaths with the same five labels share a row with their number, so the store is bounded by
    the labels' values and not by the records. No label is NULL.
    """
    deaths = co.on_spine(pn.counties(inputs), pn.screened_cohort(inputs, OPIOID))
    labelled = deaths.select(
        F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"), F.col("year"),
        F.coalesce(recodes.hispanic_label(), recodes.race_exclusive_label()).alias("race_group"),
        recodes.sex_label().alias("sex_group"), F.coalesce(recodes.age_label(), F.lit("none")).alias("age_group"))
    counted = labelled.groupBy(*LABELS).agg(F.count(F.lit(1)).alias("deaths"))
    counted.write.parquet(path)
    return deaths.sparkSession.read.schema(counted.schema).parquet(path)


def cross_table(store: DataFrame, *labels: str) -> DataFrame:
    """Deaths by the given labels, from the store alone."""
    return store.groupBy(*labels).agg(F.sum("deaths").alias("deaths"))


def every_cross_table(inputs: MortalityInputs) -> DataFrame:
    """All cross-tables of the five labels in one; NULL stands for all values together."""
    store = store_labels(inputs, new_work_dir(inputs.death_lines.sparkSession, "death-labels"))
    return store.cube(*LABELS).agg(F.sum("deaths").alias("deaths")).where("deaths > 0")
