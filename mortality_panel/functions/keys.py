"""Key and measure expressions shared by the panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PANEL_KEYS = ("fips", "year", "month")


def year_from_file_name(col: str = "file_name", pos: int = 5, length: int = 4) -> Column:
    """Year of death taken from characters 5-8 of the landed file's name."""
    return F.substring(F.col(col), pos, length).try_cast("int")


def fips(state_fips: str = "state_fips", county_code: str = "county_code") -> Column:
    """County FIPS code: state code x 1000 + county code (AL 001 is 1001)."""
    return F.col(state_fips) * 1000 + F.col(county_code)


def fips_bymonth() -> Column:
    """County-month key fips|yyyy|mm as one integer, e.g. 1001201801."""
    return (F.col("fips").cast("long") * 1_000_000 + F.col("year").cast("long") * 100
            + F.col("month").cast("long"))


def yearmonth() -> Column:
    """Period label yyyymm."""
    return F.col("year") * 100 + F.col("month")


def rate(deaths: str, population: str = "poptot") -> Column:
    """Plain ratio deaths / population; NULL when population is 0 or NULL."""
    return F.when(F.col(population) != 0, F.col(deaths) / F.col(population)).cast("double")
