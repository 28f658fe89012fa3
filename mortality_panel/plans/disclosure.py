"""Publish counts with their totals so that no small count can be worked out.

Counties add up to states and states to the nation. A count from 1 to 9 is withheld at
every level, but its total minus its published neighbours may still give it away. A few
more counts are withheld for that, and none of them could be published as well.

What a reader can work out follows from sums of counts that are whole and not negative:

* Withheld counties of a published state share a known remainder. Each of them can be 0
  and can be 10 if there are two or more and the remainder is 10 or more. If not, one
  county above 9 is withheld with them.
* Withheld states share what the nation leaves over, less their published counties. If
  they are a single state or share less than 10, one more state is withheld. Its own
  withheld counties must bring the shared amount to 10.
* Counties of a withheld state are as free as the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.plans import analysis as an
from mortality_panel.sources.tables import MortalityInputs

SMALLEST, LARGEST = an.SMALL_CELL
ENOUGH = LARGEST + 1


def _small(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).between(SMALLEST, LARGEST)


def withheld_states(counties: DataFrame) -> DataFrame:
    """Per year and state: its total, the nation's, and what must be withheld.

    ``state_hidden`` and ``nation_hidden`` say whether these totals are withheld, and
    ``extra_county`` names a county above 9 that is withheld to protect others.
    """
    large = F.col("deaths") >= ENOUGH
    states = counties.groupBy("year", "state_fips").agg(
        F.sum("deaths").alias("state_deaths"), F.count_if(_small("deaths")).alias("small"),
        F.coalesce(F.sum(F.when(_small("deaths"), F.col("deaths"))), F.lit(0)).alias("small_sum"),
        F.min(F.when(large, F.struct("deaths", "fips")))["fips"].alias("least_large"))
    total = F.col("state_deaths")
    nation = states.groupBy("year").agg(
        F.sum(total).alias("nation_deaths"), F.count_if(_small(total)).alias("hidden"),
        F.coalesce(F.sum(F.when(_small(total), total)), F.lit(0)).alias("hidden_sum"))
    known = states.join(nation, "year")
    exposed = (F.col("nation_deaths") >= ENOUGH) & (F.col("hidden") > 0) \
        & ((F.col("hidden") == 1) | (F.col("hidden_sum") < ENOUGH))
    lacks = F.col("small_sum") + F.col("hidden_sum") < ENOUGH
    # A state whose small counties suffice comes first, then the smallest state.
    partner = known.where(exposed & (total >= ENOUGH)).groupBy("year") \
        .agg(F.min(F.struct(lacks.alias("lacks"), "state_deaths", "state_fips"))["state_fips"].alias("partner"))
    joined = known.join(partner, "year", "left")
    is_partner = F.coalesce(F.col("state_fips") == F.col("partner"), F.lit(False))
    alone = (F.col("small") == 1) | ((F.col("small") > 0) & (F.col("small_sum") < ENOUGH))
    return joined.select(
        "year", "state_fips", "state_deaths", "nation_deaths",
        (_small(total) | is_partner).alias("state_hidden"), _small("nation_deaths").alias("nation_hidden"),
        F.when(F.when(is_partner, lacks).otherwise(alone), F.col("least_large")).alias("extra_county"))


def protected_totals(counties: DataFrame) -> DataFrame:
    """Counts of counties, states and the nation per year, NULL where withheld.

    ``counties`` has one row of ``deaths`` per ``fips`` and ``year``.
    """
    counts = counties.select("year", F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"),
                             "fips", "deaths")
    states = withheld_states(counts)

    def level(name: str, code: Column, hidden: Column, deaths: str) -> list[Column]:
        return [F.col("year"), F.lit(name).alias("level"), code.cast("int").alias("code"),
                F.when(~hidden, F.col(deaths)).alias("deaths")]

    extra = F.coalesce(F.col("fips") == F.col("extra_county"), F.lit(False))
    per_county = counts.join(states, ["year", "state_fips"]) \
        .select(*level("county", F.col("fips"), _small("deaths") | extra, "deaths"))
    per_state = states.select(*level("state", F.col("state_fips"), F.col("state_hidden"), "state_deaths"))
    nation = states.select("year", "nation_hidden", "nation_deaths").distinct() \
        .select(*level("nation", F.lit(0), F.col("nation_hidden"), "nation_deaths"))
    return per_county.union(per_state).union(nation)


def protected_opioid_deaths(inputs: MortalityInputs) -> DataFrame:
    """Yearly opioid deaths of counties, states and the nation that reveal no small count."""
    annual = an.annual_deaths(inputs).withColumnRenamed(an.TOTAL, "deaths")
    return protected_totals(annual)
