"""How much of a change in the death rate comes from ageing, and how much from risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.plans.surveillance import AGE_BANDS, PER_100K, people_by_age
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs


def rate_change_decomposition(inputs: MortalityInputs, age_population: DataFrame) -> DataFrame:
    """Yearly change of each state's opioid death rate per 100,000, split into two effects.

    The rate is the sum over age bands of the band's share of the people times the band's own
    rate. Each factor's change is weighted by the mean of the other factor in both years, so
    the effects add up to the whole change whichever factor is taken first. Deaths without a
    known age are left out, and a county counts in a pair of years if all its bands have people
    in both.
    """
    deaths = co.on_spine(pn.counties(inputs), pn.screened_cohort(inputs, OPIOID)) \
        .where(F.col("age").between(1, AGE_BANDS)) \
        .groupBy("fips", "year", F.col("age").alias("age_band")).agg(F.count(F.lit(1)).alias("deaths"))
    county_years = people_by_age(inputs, age_population).where(F.col("poptot") > 0) \
        .join(deaths, ["fips", "year", "age_band"], "left") \
        .groupBy("fips", "year").agg(F.array_sort(F.collect_list(F.struct(
            "age_band", "poptot", F.coalesce("deaths", F.lit(0)).alias("deaths")))).alias("bands")) \
        .where(F.size("bands") == AGE_BANDS)
    # Every county-year is the later year of one pair and the earlier year of the next.
    pairs = county_years.select("fips", "bands", F.explode(F.array(
        F.struct("year", F.lit(True).alias("later")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("later")))).alias("pair")) \
        .groupBy("fips", "pair.year").agg(F.max(F.when(F.col("pair.later"), F.col("bands"))).alias("now"),
                                          F.max(F.when(~F.col("pair.later"), F.col("bands"))).alias("before")) \
        .where("now is not null and before is not null")
    bands = pairs.select(F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"), "year",
                         F.explode(F.arrays_zip("now", "before")).alias("b")) \
        .groupBy("state_fips", "year", "b.now.age_band").agg(
            *[F.sum(f"b.{when}.{what}").alias(f"{what}_{when}")
              for when in ("now", "before") for what in ("poptot", "deaths")])
    states = bands.groupBy("state_fips", "year").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in bands.columns if c not in ("state_fips", "year")])))
        .alias("bands"), *[F.sum(c).alias(c) for c in bands.columns if c.startswith(("poptot", "deaths"))])

    def share(band: Column, when: str) -> Column:
        return band[f"poptot_{when}"] / F.col(f"poptot_{when}")

    def band_rate(band: Column, when: str) -> Column:
        return PER_100K * band[f"deaths_{when}"] / band[f"poptot_{when}"]

    def effect(changing, weighing) -> Column:
        return F.aggregate("bands", F.lit(0.0), lambda total, b: total + (
            changing(b, "now") - changing(b, "before")) * (weighing(b, "now") + weighing(b, "before")) / 2)

    return states.select(
        "state_fips", "year", (PER_100K * F.col("deaths_before") / F.col("poptot_before")).alias("rate_before"),
        (PER_100K * F.col("deaths_now") / F.col("poptot_now")).alias("rate"),
        effect(share, band_rate).alias("ageing_effect"), effect(band_rate, share).alias("risk_effect"))
