"""Life expectancy per state, with and without one cause of death."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.codes import to_int
from mortality_panel.functions.keys import fips
from mortality_panel.functions.layout import field
from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.plans.surveillance import AGE_BANDS, people_by_age
from mortality_panel.session import shared_dir
from mortality_panel.sources.lookups import UNDERLYING
from mortality_panel.sources.records import candidate_lines
from mortality_panel.sources.tables import MortalityInputs

# Years that a person can spend in a band; the last one has no end.
BAND_YEARS = (1.0, 4.0, *[10.0] * (AGE_BANDS - 3))


def deaths_by_age(inputs: MortalityInputs) -> DataFrame:
    """Deaths of every cause per county, year and age band, and the overdoses among them.

    One scan counts the deaths and finds the input years. All records pass through the
    shuffle that drops copies, with no more columns than needed; the counts are stored.
    """
    raw = candidate_lines(inputs.death_lines).select(
        "file_name", "line_no", "year", *[field(n).alias(n) for n in co.RECORD_FIELDS],
        co.underlying_match(inputs.codes(UNDERLYING)).alias("overdose"))
    age = to_int(F.col("age"))
    counted = co.numeric_screen() & to_int(F.col("month")).between(1, 12) & age.between(1, AGE_BANDS)
    once = raw.select("year", *[F.when(counted, F.col(c)).alias(c) for c in (
        "file_name", "line_no", "state_abbr", "county_code", "overdose")],
        F.when(counted, age).alias("age_band")).distinct()
    shared_dir(once.sparkSession)
    counts = once.groupBy("year", "state_abbr", "county_code", "age_band").agg(
        F.count("line_no").alias("deaths"), F.count_if("overdose").alias("overdose_deaths")) \
        .checkpoint(eager=True)
    inputs.remember_years(counts)
    states = inputs.state_codes.select("state_abbr", "state_fips")
    return counts.join(states, "state_abbr") \
        .withColumn("county_code", to_int(F.col("county_code"))).withColumn("fips", fips()) \
        .join(pn.counties(inputs).select("fips"), "fips", "left_semi") \
        .select("fips", "year", "age_band", "deaths", "overdose_deaths")


def years_left(rates: Column) -> Column:
    """Mean years left at the start of every age band, for someone who meets these death rates.

    ``rates`` holds the yearly death rate of each band in order. The table is built from the
    last band back: a person lives through part of a band, and then through what the next
    ones give to those who survive it. All are NULL if nobody dies in the last band.
    """
    last = F.element_at(rates, -1)
    steps = F.reverse(F.arrays_zip(F.slice(rates, 1, AGE_BANDS - 1).alias("rate"),
                                   F.lit(list(BAND_YEARS)).alias("years")))

    def before(later: Column, band: Column) -> Column:
        rate, years = band["rate"], band["years"]
        survive = F.exp(-rate * years)
        lived = F.when(rate > 0, -F.expm1(-rate * years) / rate).otherwise(years)
        return F.concat(F.array(lived + survive * later[0]), later)

    return F.when(last > 0, F.aggregate(steps, F.array(1 / last), before))


def cause_deleted_life_table(inputs: MortalityInputs, age_population: DataFrame) -> DataFrame:
    """Life expectancy per state, year and age band, and the years lost to overdoses.

    Counties count in the years for which all their age bands have people. Without
    overdoses, the people who died of them meet the death rates of everyone else.
    """
    deaths = deaths_by_age(inputs)
    whole = people_by_age(inputs, age_population).where(F.col("poptot") > 0) \
        .groupBy("fips", "year").agg(F.map_from_entries(F.collect_list(F.struct("age_band", "poptot")))
                                     .alias("people")) \
        .where(F.size("people") == AGE_BANDS) \
        .select("fips", "year", F.explode("people").alias("age_band", "people"))
    bands = whole.join(deaths, ["fips", "year", "age_band"], "left") \
        .groupBy(F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"), "year", "age_band") \
        .agg(F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
             F.coalesce(F.sum("overdose_deaths"), F.lit(0)).alias("overdose_deaths"),
             F.sum("people").alias("people"))
    table = bands.groupBy("state_fips", "year").agg(F.array_sort(F.collect_list(F.struct(
        "age_band", "deaths", "overdose_deaths", "people"))).alias("bands"))
    every = F.transform("bands", lambda b: b["deaths"] / b["people"])
    others = F.transform("bands", lambda b: (b["deaths"] - b["overdose_deaths"]) / b["people"])
    return table.withColumn("life", years_left(every)).withColumn("without", years_left(others)) \
        .select("state_fips", "year", "life", "without", F.posexplode("bands").alias("at", "band")) \
        .select("state_fips", "year", F.col("band.age_band").cast("int").alias("age_band"),
                "band.deaths", "band.overdose_deaths", "band.people",
                F.get("life", F.col("at")).alias("life_expectancy"),
                F.get("without", F.col("at")).alias("without_overdoses")) \
        .withColumn("years_lost", F.col("without_overdoses") - F.col("life_expectancy"))
