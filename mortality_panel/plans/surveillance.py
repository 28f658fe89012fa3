"""Reports for overdose surveillance: adjusted and smoothed rates, trends, alerts, drugs.

Records are counted first; what follows works on county-years or county-months,
whose number is set by the geography and not by the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortality_panel.functions.codes import contains_any
from mortality_panel.functions.intervals import growth, poisson_limits, share_at_least
from mortality_panel.functions.keys import PANEL_KEYS
from mortality_panel.functions.layout import field
from mortality_panel.operators import cohort as co
from mortality_panel.plans import analysis as an
from mortality_panel.plans import panel as pn
from mortality_panel.session import ship_package
from mortality_panel.sources.lookups import OPIOID, UNDERLYING
from mortality_panel.sources.tables import MortalityInputs

AGE_BANDS = 11
PER_100K = 100_000.0

# The record axis: twenty entries of five characters, the code in the first four.
RECORD_AXIS = [341 + 5 * k for k in range(20)]
# Poisoning by drugs, medicaments and biological substances: T36.0 to T50.9.
DRUG_CODE = "^T(3[6-9]|4[0-9]|50)[0-9]$"
# The same without T50.9, other and unspecified drugs.
SPECIFIC_DRUGS = [f"T{n}" for n in range(36, 50)] + [f"T50{n}" for n in range(9)]

# A month is compared with the twelve before it, and false alarms are kept at 5%.
MONTHS_BEFORE = 12
FALSE_ALARMS = 0.05


def _overdose_deaths(inputs: MortalityInputs, keep: dict) -> DataFrame:
    """Screened overdose deaths on the grid, whatever the drug, with the ``keep`` columns."""
    scanned = pn.cohort_scan(inputs, co.underlying_match(inputs.codes(UNDERLYING)), keep)
    typed = co.screen_fields(pn.cohort_rows(scanned), inputs.state_codes, keep=tuple(keep))
    return co.on_spine(pn.counties(inputs), typed)


def people_by_age(inputs: MortalityInputs, age_population: DataFrame) -> DataFrame:
    """``poptot`` per listed county, input year and age band, where the county's state agrees."""
    states = inputs.state_codes.select("state_abbr", F.col("state_name").alias("state"))
    people = age_population.select("state_abbr", "fips", "year", "age_band", "poptot").distinct() \
        .join(states, "state_abbr").drop("state_abbr")
    return an.county_years(inputs).select("fips", "state", "year") \
        .join(people, ["fips", "year", "state"]).drop("state")


def age_adjusted_rate(inputs: MortalityInputs, age_population: DataFrame,
                      standard: DataFrame) -> DataFrame:
    """Annual opioid death rate per 100,000 that a county would have with the standard ages.

    Deaths without a known age band are counted in ``age_unknown`` and enter no
    rate. The rate is NULL if a band's population is unknown, or is 0 despite deaths.
    """
    deaths = co.on_spine(pn.counties(inputs), pn.screened_cohort(inputs, OPIOID)) \
        .groupBy("fips", "year", F.when(F.col("age").between(1, AGE_BANDS), F.col("age"))
                 .otherwise(0).alias("age_band")).agg(F.count(F.lit(1)).alias("deaths"))
    people = people_by_age(inputs, age_population)
    # Band 0 takes the deaths of unknown age; it has no population and no weight.
    bands = an.county_years(inputs).select(
        "fips", "year", F.explode(F.sequence(F.lit(0), F.lit(AGE_BANDS))).alias("age_band"))
    joined = bands.join(deaths, ["fips", "year", "age_band"], "left") \
        .join(people, ["fips", "year", "age_band"], "left") \
        .join(standard.select("age_band", "stdpop"), "age_band", "left") \
        .fillna(0, subset=["deaths"])
    known = F.col("age_band") > 0
    expected = F.when(F.col("poptot") > 0, F.col("deaths") / F.col("poptot") * F.col("stdpop")) \
        .when((F.col("poptot") == 0) & (F.col("deaths") == 0), 0.0)
    return joined.groupBy("fips", "year").agg(
        F.sum("deaths").alias("opioid_death"),
        F.sum(F.when(~known, F.col("deaths"))).alias("age_unknown"),
        F.when(F.count_if(known & expected.isNull()) == 0,
               PER_100K * F.sum(F.when(known, expected)) / F.sum(F.when(known, F.col("stdpop"))))
        .alias("age_adjusted_rate"))


def drug_combinations(inputs: MortalityInputs) -> DataFrame:
    """Overdose deaths per year and exact set of drug codes, such as ``T401+T404``."""
    entries = F.array(*[F.substring("line", at, 4) for at in RECORD_AXIS])
    drugs = F.array_sort(F.array_distinct(F.filter(entries, lambda c: c.rlike(DRUG_CODE))))
    deaths = _overdose_deaths(inputs, {"combination": F.array_join(drugs, "+")})
    counted = deaths.groupBy("year", "combination").agg(F.count(F.lit(1)).alias("deaths"))
    number = F.when(F.col("combination") == "", 0).otherwise(F.size(F.split("combination", r"\+")))
    return counted.select("year", "combination", number.alias("drugs"), "deaths")


def unspecified_drug_correction(inputs: MortalityInputs) -> DataFrame:
    """Annual opioid deaths per county, with a share of the deaths that name no drug.

    That share is the part that opioid deaths have in the state's overdose deaths
    of the year that name a drug; it is unknown where none does.
    """
    contributing = field("contributing")
    opioid = contains_any(contributing, inputs.codes(OPIOID))
    deaths = _overdose_deaths(inputs, {
        "opioid": opioid, "unspecified": ~opioid & ~contains_any(contributing, SPECIFIC_DRUGS)})
    counts = deaths.groupBy("fips", "year").agg(
        F.count(F.lit(1)).alias("overdose_death"), F.count_if("opioid").alias("opioid_death"),
        F.count_if("unspecified").alias("unspecified_death"))
    names = ["overdose_death", "opioid_death", "unspecified_death"]
    every = an.county_years(inputs).select("fips", "year").join(counts, ["fips", "year"], "left") \
        .fillna(0, subset=names)
    # A window holds the counties of one state in one year.
    state = Window.partitionBy(F.floor(F.col("fips") / 1000), "year")
    named = F.sum(F.col("overdose_death") - F.col("unspecified_death")).over(state)
    share = F.try_divide(F.sum("opioid_death").over(state), named)
    hidden = F.when(F.col("unspecified_death") == 0, 0.0).otherwise(F.col("unspecified_death") * share)
    return every.select("fips", "year", *names, hidden.alias("hidden_opioid")) \
        .withColumn("corrected_death", F.col("opioid_death") + F.col("hidden_opioid"))


def smoothed_county_rates(inputs: MortalityInputs) -> DataFrame:
    """Annual opioid death rates, those of small counties drawn towards the national rate.

    Empirical Bayes: a county's own rate weighs as much as the true differences
    between counties exceed the chance variation of a county of its size.
    """
    year = Window.partitionBy("year")  # one row per county
    people = F.when(F.col("poptot") > 0, F.col("poptot"))
    rated = an.annual_county_death_rate(inputs) \
        .withColumn("_people", F.sum(people).over(year)) \
        .withColumn("_mean", F.sum(F.when(people.isNotNull(), F.col(an.TOTAL))).over(year)
                    / F.col("_people"))
    spread = F.sum(people * F.pow(F.col("death_rate") - F.col("_mean"), 2)).over(year)
    chance = F.col("_mean") * F.count(people).over(year)
    varied = rated.withColumn("_between", (spread - chance) / F.col("_people"))
    weight = F.when(people.isNotNull(), F.when(
        F.col("_between") > 0, F.col("_between") / (F.col("_between") + F.col("_mean") / people))
        .otherwise(0.0))
    return varied.withColumn("weight", weight).select(
        "fips", "year", an.TOTAL, "poptot", "death_rate", "weight",
        (F.col("weight") * F.col("death_rate") + (1 - F.col("weight")) * F.col("_mean"))
        .alias("smoothed_rate"))


def exact_poisson_rate_ci(inputs: MortalityInputs) -> DataFrame:
    """Annual opioid death rates per 100,000 with exact 95% Poisson limits."""
    annual = an.annual_county_death_rate(inputs)
    ship_package(annual.sparkSession)
    # Limits depend on the count alone, so each count is worked out once.
    limits = annual.select(an.TOTAL).distinct().withColumn("_limits", poisson_limits(an.TOTAL))

    def per_100k(count: str):
        return F.when(F.col("poptot") > 0, F.col(count) * PER_100K / F.col("poptot"))

    return annual.join(limits, an.TOTAL).select(
        "fips", "year", an.TOTAL, "poptot", per_100k(an.TOTAL).alias("rate"),
        per_100k("_limits.low").alias("rate_low"), per_100k("_limits.high").alias("rate_high"))


def county_rate_trend(inputs: MortalityInputs) -> DataFrame:
    """Yearly growth of each county's opioid death rate, by Poisson regression.

    Years without population are left out. ``yearly_ratio`` 1.05 means 5% a year;
    it is NULL where no finite growth fits best.
    """
    annual = an.annual_county_death_rate(inputs)
    ship_package(annual.sparkSession)
    rated = F.col("poptot") > 0
    history = annual.groupBy("fips").agg(
        F.count_if(rated).cast("int").alias("years"),
        F.coalesce(F.sum(F.when(rated, F.col(an.TOTAL))), F.lit(0)).alias(an.TOTAL),
        F.collect_list(F.when(rated, F.array("year", "poptot", an.TOTAL))).alias("_history"))
    return history.withColumn("_fit", growth("_history")) \
        .select("fips", "years", an.TOTAL, "_fit.yearly_ratio", "_fit.std_error")


def death_spike_alerts(inputs: MortalityInputs) -> DataFrame:
    """County-months with more opioid deaths than the twelve months before suggest.

    If all thirteen months had one rate, each death would fall in the last with a
    chance of 1/13. Alerts are the smallest probabilities of a month's counties
    for which at most 5% are expected to be false (Benjamini-Hochberg).
    """
    grid = an.grid_opioid_counts(inputs).withColumn("_t", F.col("year") * 12 + F.col("month"))
    before = Window.partitionBy("fips").orderBy("_t").rangeBetween(-MONTHS_BEFORE, -1)
    compared = grid.withColumn("prior_12", F.sum(an.TOTAL).over(before)) \
        .withColumn("_months", F.count(F.lit(1)).over(before)) \
        .where(F.col("_months") == MONTHS_BEFORE)
    ship_package(grid.sparkSession)
    # Few pairs of counts are different, so each is worked out once.
    pair = [an.TOTAL, "prior_12"]
    chances = compared.select(*pair).distinct().withColumn("p_value", share_at_least(
        an.TOTAL, F.col(an.TOTAL) + F.col("prior_12"), F.lit(1 / (MONTHS_BEFORE + 1))))
    month = Window.partitionBy("year", "month")  # one row per county
    rank = F.count(F.lit(1)).over(month.orderBy("p_value").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = compared.join(chances, pair).withColumn("_rank", rank) \
        .withColumn("_counties", F.count(F.lit(1)).over(month))
    passed = F.col("p_value") <= FALSE_ALARMS * F.col("_rank") / F.col("_counties")
    limit = F.max(F.when(passed, F.col("p_value"))).over(month)
    return ranked.select(*PANEL_KEYS, *pair, "p_value",
                         F.coalesce(F.col("p_value") <= limit, F.lit(False)).alias("alert"))
