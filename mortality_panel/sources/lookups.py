"""Lookup tables: ICD-10 code sets, the state crosswalk, the county list and
annual county population.

Lookups are small and fixed in size (tens of codes, 51 states, about 3,100
counties, counties x years of population). Joins against them are left to
Spark's size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold`` and
AQE), which falls back to a shuffle join if a lookup is ever larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.functions.codes import validate_codes

UNDERLYING = "underlying"
OPIOID = "opioid"
BENZODIAZEPINE = "benzodiazepine"
CODE_SETS = (UNDERLYING, OPIOID, BENZODIAZEPINE)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup shipped as CSV with a header; every column is text.

    A byte-order mark and CRLF line ends are no part of the values. An empty field
    is NULL and a quoted empty one is empty text; spaces stay.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="\x01",
                          encoding="UTF-8")


# ---------------------------------------------------------------- code sets

def code_set_members(icd_code_sets: DataFrame) -> DataFrame:
    """One row per distinct (code_set, icdcode), codes as given."""
    return icd_code_sets.select("code_set", "icdcode").distinct()


def collect_code_sets(icd_code_sets: DataFrame) -> dict[str, tuple[str, ...]]:
    """All code sets as ``{code_set: codes}``, each set validated.

    Empty sets and blank codes are rejected: an empty pattern would match
    every record.
    """
    rows = code_set_members(icd_code_sets).collect()
    sets: dict[str, list[str]] = {}
    for row in rows:
        sets.setdefault(row["code_set"], []).append(row["icdcode"])
    return {name: validate_codes(codes, name) for name, codes in sets.items()}


def require_code_set(code_sets: dict[str, tuple[str, ...]], name: str) -> tuple[str, ...]:
    if name not in code_sets:
        raise ValueError(f"code set {name!r} has no codes")
    return code_sets[name]


def read_code_set_csv(spark: SparkSession, path: str, code_set: str) -> DataFrame:
    """Read one code list shipped as CSV (header ``icdcode[,description]``).

    Returns the ``icd_code_sets`` layout so it can be unioned with other sets.
    """
    df = read_csv(spark, path)
    desc = F.col("description") if "description" in df.columns else F.lit("")
    return df.select(F.lit(code_set).alias("code_set"), "icdcode",
                     desc.alias("description"))


# ---------------------------------------------------------------- states

def state_crosswalk(state_codes: DataFrame) -> DataFrame:
    """State crosswalk with ``state``, a copy of the name used as join column."""
    return state_codes.select("state_name", "state_fips", "state_abbr",
                              F.col("state_name").alias("state"))


def read_states_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the state crosswalk CSV (``state_name,state_fips,state_abbr``)."""
    return read_csv(spark, path).select(
        "state_name", F.col("state_fips").try_cast("int").alias("state_fips"), "state_abbr")


# ---------------------------------------------------------------- counties

def panel_counties(county_codes: DataFrame) -> DataFrame:
    """Counties that define the panel's geography: rows with a county name.

    ``fips`` must be unique among them; a duplicate fails the job instead of
    silently doubling every panel row of that county.
    """
    named = county_codes.where(F.col("county").isNotNull()).select("fips", "county", "state")
    counted = named.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("fips")))
    checked = F.when(F.col("_copies") > 1,
                     F.raise_error(F.concat(F.lit("duplicate county fips "),
                                            F.col("fips").cast("string"))))
    return counted.where(checked.isNull()).drop("_copies")


def checked_counties(county_codes: DataFrame) -> DataFrame:
    """The named counties, after checking once (a small aggregate over the
    lookup) that no fips repeats; plans using the result carry no check."""
    named = county_codes.where(F.col("county").isNotNull()).select("fips", "county", "state")
    repeated = named.groupBy("fips").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"duplicate county fips {repeated[0]['fips']}")
    return named


def read_counties_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a county list CSV (``fips,county,state``, extra columns pass through)."""
    return read_csv(spark, path).withColumn("fips", F.col("fips").try_cast("int"))


# ---------------------------------------------------------------- population

def population_by_county_year(county_population: DataFrame) -> DataFrame:
    """Annual county population, one row per (fips, year).

    Rows repeated for a county-year are identical copies, so removing
    repeated rows keeps one per county-year (a hash aggregate).
    """
    return county_population.select("fips", "year", "state_abbr", "poptot").distinct()


def population_by_state(state_codes: DataFrame, county_population: DataFrame) -> DataFrame:
    """Left join from the crosswalk to population on ``state_abbr``.

    Population of areas outside the crosswalk is dropped; a state without any
    population row keeps one row with NULL fips, year and poptot.
    """
    pop = population_by_county_year(county_population)
    return (state_codes.join(pop, "state_abbr", "left")
            .select(F.col("state_name").alias("state"), "state_fips", "state_abbr", "fips", "year",
                    "poptot"))


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read annual county population CSV (``state_abbr,fips,year,poptot``)."""
    return (read_csv(spark, path).withColumn("fips", F.col("fips").try_cast("int"))
            .withColumn("year", F.col("year").try_cast("int"))
            .withColumn("poptot", F.col("poptot").try_cast("long")))
