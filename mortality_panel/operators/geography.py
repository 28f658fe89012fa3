"""The county-month spine: every county x input year x month.

The spine is built from the county list alone: years (a short literal list)
and months are exploded onto each county, so no join pairs rows and the spine
has exactly counties x years x 12 rows. Its size depends on the geography and
the number of years, never on the number of death records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.keys import PANEL_KEYS, fips_bymonth, yearmonth

SPINE_COLUMNS = ("fips", "county", "state", "year", "month", "fips_bymonth", "state_fips",
                 "state_abbr", "yearmonth")


def state_codes_by_name(state_codes: DataFrame) -> DataFrame:
    """Crosswalk keyed by the full state name (``state``)."""
    return state_codes.select(F.col("state_name").alias("state"), "state_fips", "state_abbr")


def _year_array(years: Sequence[int]):
    return F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")


def county_month_keys(counties: DataFrame, years: Sequence[int]) -> DataFrame:
    """(fips, year, month) of every county x year x month 1-12."""
    return (counties.select("fips", F.explode(_year_array(years)).alias("year"))
            .select("fips", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))


def county_month_spine(counties: DataFrame, state_codes: DataFrame,
                       years: Sequence[int]) -> DataFrame:
    """Counties x years x months 1-12 with state codes and period keys.

    ``counties`` is the panel county list (``fips, county, state``). State codes
    come from the crosswalk row whose name equals ``state`` exactly; a county
    whose state name differs keeps NULL codes.
    """
    grid = (counties.select("fips", "county", "state", F.explode(_year_array(years)).alias("year"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    enriched = grid.join(state_codes_by_name(state_codes), "state", "left")
    return enriched.select("fips", "county", "state", "year", "month",
                           fips_bymonth().alias("fips_bymonth"), "state_fips", "state_abbr",
                           yearmonth().alias("yearmonth"))


def densify(spine: DataFrame, counts: DataFrame, count_cols: Sequence[str],
            keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Left join counts onto the spine; county-months without deaths get 0.

    Count rows off the spine (unlisted counties, impossible months) find no
    spine row and drop out. Both sides are bounded by the spine's size.
    """
    joined = spine.join(counts.select(*keys, *count_cols), list(keys), "left")
    return joined.fillna(0, subset=list(count_cols))


def _folded(name: str) -> Column:
    """A name in lower case without surrounding white space, tabs and line breaks included."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def unmatched_county_states(counties: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Named counties whose state matches no crosswalk name exactly.

    ``folded_match`` is the crosswalk name that equals the state when both are
    compared ignoring case and surrounding white space, else NULL.
    """
    exact = state_codes.select(F.col("state_name").alias("state"))
    missing = counties.join(exact, "state", "left_anti")
    folded = state_codes.select(_folded("state_name").alias("_key"),
                                F.col("state_name").alias("folded_match"))
    keyed = missing.withColumn("_key", _folded("state"))
    return keyed.join(folded, "_key", "left").select("fips", "county", "state", "folded_match")
