"""Attach annual county population to the county-month spine.

A population row serves a spine row when fips and year match and its
``state_abbr`` maps, through the crosswalk, to the county's state name. The
annual value repeats on all twelve months. Population is keyed by
(fips, year) after removing identical copies, so the join never multiplies
spine rows; a missing or NULL value is 0 and the rate is then NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.sources.lookups import population_by_county_year


def population_for_counties(county_population: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Population keyed by (fips, year, state) with the crosswalk's state name."""
    pop = population_by_county_year(county_population)
    names = state_codes.select("state_abbr", F.col("state_name").alias("state"))
    return pop.join(names, "state_abbr", "inner").select(
        "fips", "year", "state", "poptot", F.lit(True).alias("_pop_row"))


def attach_population(spine: DataFrame, county_population: DataFrame,
                      state_codes: DataFrame, keep_match: bool = False) -> DataFrame:
    """Add ``poptot`` (0 when unknown) to every spine row.

    With ``keep_match`` the columns ``_pop_row`` (a row matched) and
    ``_pop_raw`` (its raw value) are kept for coverage reports.
    """
    pop = population_for_counties(county_population, state_codes)
    joined = spine.join(pop, ["fips", "year", "state"], "left")
    out = joined.withColumn("_pop_raw", F.col("poptot")) \
        .withColumn("poptot", F.coalesce(F.col("poptot"), F.lit(0).cast("long")))
    if keep_match:
        return out
    return out.drop("_pop_row", "_pop_raw")


def coverage_gaps(county_years: DataFrame, county_population: DataFrame,
                  state_codes: DataFrame) -> DataFrame:
    """County-years whose population is unknown or zero, with the cause.

    ``county_years`` holds distinct (fips, year, state) of the spine.
    """
    matched = attach_population(county_years, county_population, state_codes, keep_match=True)
    cause = (F.when(F.col("_pop_row").isNull(), "no_row")
             .when(F.col("_pop_raw").isNull(), "null")
             .when(F.col("_pop_raw") == 0, "zero"))
    return matched.select("fips", "year", "state", cause.alias("cause")).where(
        F.col("cause").isNotNull())


def join_rejects(county_population: DataFrame, state_codes: DataFrame, counties: DataFrame,
                 years: Sequence[int]) -> DataFrame:
    """Population rows no spine row can use, with the first reason that applies.

    Reasons: 'state' (abbreviation not in the crosswalk), 'county' (not a panel
    county), 'state_name' (the county's state differs from the crosswalk name),
    'year' (not an input year).
    """
    pop = population_by_county_year(county_population)
    names = state_codes.select("state_abbr", F.col("state_name").alias("_xname"))
    county_state = counties.select("fips", F.col("state").alias("_cstate"))
    joined = pop.join(names, "state_abbr", "left").join(county_state, "fips", "left")
    reason = (F.when(F.col("_xname").isNull(), "state")
              .when(F.col("_cstate").isNull(), "county")
              .when(F.col("_cstate") != F.col("_xname"), "state_name")
              .when(~F.col("year").isin([int(y) for y in years]), "year"))
    return joined.select("fips", "year", "state_abbr", reason.alias("reason")).where(
        F.col("reason").isNotNull())
