"""How published counts changed as record files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortality_panel.functions.keys import PANEL_KEYS
from mortality_panel.plans import panel as pn
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.records import candidate_lines
from mortality_panel.sources.tables import MortalityInputs


def panel_versions(inputs: MortalityInputs) -> DataFrame:
    """Versions of the opioid death count of every grid row.

    A row's first version begins when the first line of its year lands; each later
    landing that adds deaths to the row begins another. The rows valid at a time are
    the panel as it stood then. Deaths are counted per landing time first, so all
    that follows is bounded by grid rows and landings, not by records.
    """
    first = candidate_lines(inputs.death_lines).where(F.col("year").isNotNull()) \
        .groupBy("year").agg(F.min("file_modified").alias("valid_from"))
    records = pn.screened_cohort(inputs, OPIOID, {"file_modified": F.col("file_modified")})
    landed = records.groupBy(*PANEL_KEYS, F.col("file_modified").alias("valid_from")) \
        .agg(F.count(F.lit(1)).alias("added"))
    grid = pn.spine_keys(inputs)
    begun = grid.join(first, "year").select(*PANEL_KEYS, "valid_from", F.lit(0).cast("long").alias("added"))
    changes = begun.unionByName(landed.join(grid, list(PANEL_KEYS), "left_semi")) \
        .groupBy(*PANEL_KEYS, "valid_from").agg(F.sum("added").alias("added"))
    in_time = Window.partitionBy(*PANEL_KEYS).orderBy("valid_from")
    return changes.select(
        *PANEL_KEYS, F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.sum("added").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("opioid_death"))
