"""Derived analyses over the county-month grid.

Every function here works on tables bounded by the geography (counties x
years x 12 months), after the record-level work has been aggregated. Window
functions are partitioned by county or year, so each window partition holds
at most one county's months or one year's counties.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.functions.codes import contains_any
from mortality_panel.functions.keys import PANEL_KEYS, rate
from mortality_panel.functions.layout import field
from mortality_panel.operators import cohort as co
from mortality_panel.operators import crosstab as ct
from mortality_panel.operators.geography import densify, state_codes_by_name
from mortality_panel.operators.population import attach_population
from mortality_panel.plans import panel as pn
from mortality_panel.sources.lookups import BENZODIAZEPINE, OPIOID, UNDERLYING
from mortality_panel.sources.tables import MortalityInputs

TOTAL = "opioid_death"


def county_years(inputs: MortalityInputs) -> DataFrame:
    """Every named county x input year, with the county's state."""
    years = F.array(*[F.lit(int(y)) for y in inputs.years]).cast("array<int>")
    return pn.counties(inputs).select("fips", "county", "state", F.explode(years).alias("year"))


def year_month_grid(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Input years x months 1-12 (a small, bounded table)."""
    return spark.createDataFrame([(int(y), m) for y in years for m in range(1, 13)],
                                 "year int, month int")


def opioid_counts(inputs: MortalityInputs) -> DataFrame:
    """Opioid deaths per county-month with at least one death (on or off the grid)."""
    return ct.crosstab(pn.valid_records(inputs, OPIOID, columns=PANEL_KEYS), [], TOTAL)


def grid_opioid_counts(inputs: MortalityInputs) -> DataFrame:
    """(fips, year, month, opioid_death) on every grid row, from one scan."""
    return pn.grid_counts(inputs, pn.screened_cohort(inputs, OPIOID), [], TOTAL)


def densified_totals(inputs: MortalityInputs) -> DataFrame:
    """Opioid deaths on every spine row, 0 where none, with the spine's columns."""
    return pn.with_grid_attributes(grid_opioid_counts(inputs), inputs)


def annual_deaths(inputs: MortalityInputs) -> DataFrame:
    """(fips, year, deaths) for every named county and input year."""
    return grid_opioid_counts(inputs).groupBy("fips", "year").agg(F.sum(TOTAL).alias(TOTAL))


def annual_county_deaths(inputs: MortalityInputs) -> DataFrame:
    """(fips, state, year, deaths, poptot) for every named county and input year."""
    joined = pn.counties(inputs).select("fips", "state").join(annual_deaths(inputs), "fips", "inner")
    return attach_population(joined, inputs.population, inputs.state_codes)


def annual_county_death_rate(inputs: MortalityInputs) -> DataFrame:
    """Deaths, population and rate per county and input year."""
    return annual_county_deaths(inputs).select("fips", "year", TOTAL, "poptot",
                                               rate(TOTAL).alias("death_rate"))


# Rates are published per 100,000 people.
PER_100K = 100_000.0
# Standard normal quantile of a two-sided 95% interval.
Z_95 = 1.959963984540054
# Rates on fewer deaths than this are flagged unreliable (the usual rule for vital statistics).
RELIABLE_DEATHS = 20


def _per_100k(count: Column) -> Column:
    """``count`` per 100,000 of ``poptot``; NULL where population is 0."""
    return F.when(F.col("poptot") != 0, count * F.lit(PER_100K) / F.col("poptot"))


def _byar_factor(n: Column, sign: float) -> Column:
    """Byar's cube-root factor 1 - 1/(9n) +- z/(3 sqrt n), cubed (NULL at n = 0)."""
    a = (F.lit(1.0) - F.try_divide(F.lit(1.0), F.lit(9.0) * n)
         + F.try_divide(F.lit(sign * Z_95), F.lit(3.0) * F.sqrt(n)))
    return a * a * a


def poisson_limits(deaths: str) -> tuple[Column, Column]:
    """Approximate 95% Poisson limits of a death count (Byar's method).

    Lower: n (1 - 1/(9n) - z/(3 sqrt n))^3, 0 when n is 0; upper: the same
    with n + 1 and +z. Close to the exact gamma limits for every n, and a
    closed form, so it stays a column expression.
    """
    n = F.col(deaths).cast("double")
    m = n + F.lit(1.0)
    lower = F.when(n == 0, F.lit(0.0)).otherwise(n * _byar_factor(n, -1.0))
    upper = m * _byar_factor(m, 1.0)
    return lower, upper


def annual_county_rate_ci(inputs: MortalityInputs) -> DataFrame:
    """Per county and input year: deaths, population, the rate per 100,000 with
    its 95% confidence limits, and whether the rate rests on too few deaths to
    be reliable. Small counties get wide intervals instead of misleading rates."""
    annual = annual_county_deaths(inputs)
    lower, upper = poisson_limits(TOTAL)
    return annual.select(
        "fips", "year", TOTAL, "poptot",
        _per_100k(F.col(TOTAL).cast("double")).alias("rate_per_100k"),
        _per_100k(lower).alias("ci_lower"), _per_100k(upper).alias("ci_upper"),
        (F.col(TOTAL) < RELIABLE_DEATHS).alias("unreliable"))


# Counts from 1 to 9 are withheld from public tables (small-cell rule).
SMALL_CELL = (1, 9)


def suppress_small_cells(panel: DataFrame, spec) -> DataFrame:
    """The panel without counts from 1 to 9, nor counts that would reveal them.

    Groups add up to the total and to one another, so a row with any small count
    shows no group at all: only the total and its rate, if the total is not small.
    """
    lo, hi = SMALL_CELL
    small = [F.col(c).between(lo, hi) for c in spec.count_columns]
    groups_shown, total_shown = ~reduce(or_, small), ~F.col(spec.total).between(lo, hi)

    out = [F.col(c) for c in spec.key_columns]
    out += [F.when(total_shown if c == spec.total else groups_shown, F.col(c)).alias(c)
            for c in spec.count_columns]
    if spec.population:
        out.append(F.col("poptot"))
    if spec.rate:
        out.append(F.when(total_shown, F.col("death_rate")).alias("death_rate"))
    return panel.select(*out)


def state_year_death_rate(inputs: MortalityInputs) -> DataFrame:
    """Per state of the county list and input year: deaths, the population of
    the state's counties, how many counties have no population, and the rate
    per 100,000 over the counties that have one. State codes come from the crosswalk by exact name (NULL when
    the name is not listed)."""
    annual = annual_county_deaths(inputs)
    per_state = annual.groupBy("state", "year").agg(
        F.sum(TOTAL).alias(TOTAL), F.sum("poptot").alias("poptot"),
        F.sum(F.when(F.col("poptot") != 0, F.col(TOTAL))).alias("_rated"),
        F.count(F.lit(1)).alias("counties"),
        F.count_if(F.col("poptot") == 0).alias("counties_without_population"))
    codes = state_codes_by_name(inputs.state_codes)
    return per_state.join(codes, "state", "left").select(
        "state", "state_fips", "state_abbr", "year", TOTAL,
        F.col("poptot").alias("population"), "counties", "counties_without_population",
        _per_100k(F.col("_rated").cast("double")).alias("rate_per_100k"))


def state_month_totals(inputs: MortalityInputs) -> DataFrame:
    """Roll the densified grid up to state x month, with the county count."""
    grid = densified_totals(inputs)
    return (grid.groupBy("state_fips", "state_abbr", "year", "month")
            .agg(F.sum(TOTAL).alias(TOTAL), F.count(F.lit(1)).alias("counties")))


def drug_records(inputs: MortalityInputs) -> DataFrame:
    """Screened records of either drug cohort, each line once, with both flags.

    One scan and one screen serve both drug classes; a line in both cohorts
    is one record with both flags true.
    """
    opioid = co.contributing_match(inputs.codes(OPIOID))
    benzo = co.contributing_match(inputs.codes(BENZODIAZEPINE))
    cohort = co.underlying_match(inputs.codes(UNDERLYING)) & (opioid | benzo)
    flags = {"opioid_match": opioid, "benzo_match": benzo}
    raw = pn.cohort_rows(pn.cohort_scan(inputs, cohort, flags))
    return co.screen_fields(raw, inputs.state_codes, keep=tuple(flags))


def national_monthly_series(spark: SparkSession, inputs: MortalityInputs) -> DataFrame:
    """Opioid, benzodiazepine and both-class deaths per input year and month."""
    recs = co.on_spine(pn.counties(inputs), drug_records(inputs))
    opi, bz = F.col("opioid_match"), F.col("benzo_match")
    monthly = recs.groupBy("year", "month").agg(
        F.count_if(opi).alias("opioid_death"), F.count_if(bz).alias("benzo_death"),
        F.count_if(opi & bz).alias("both_death"))
    grid = year_month_grid(spark, inputs.years)
    cols = ["opioid_death", "benzo_death", "both_death"]
    return grid.join(monthly, ["year", "month"], "left").fillna(0, subset=cols) \
        .select("year", "month", *cols)


def drug_co_involvement(inputs: MortalityInputs) -> DataFrame:
    """Per spine row: deaths with both classes, opioids only, benzodiazepines only."""
    opi, bz = F.col("opioid_match"), F.col("benzo_match")
    counts = drug_records(inputs).groupBy(*PANEL_KEYS).agg(
        F.count_if(opi & bz).alias("both"), F.count_if(opi & ~bz).alias("opioid_only"),
        F.count_if(~opi & bz).alias("benzo_only"))
    cols = ["both", "opioid_only", "benzo_only"]
    return densify(pn.spine_keys(inputs), counts, cols).select(*PANEL_KEYS, *cols)


def top_counties_by_year(inputs: MortalityInputs, n: int = 10) -> DataFrame:
    """Per year, the ``n`` counties with most deaths (ties: smaller fips first)."""
    annual = annual_deaths(inputs)
    w = Window.partitionBy("year").orderBy(F.col(TOTAL).desc(), F.col("fips").asc())
    ranked = annual.select("year", "fips", TOTAL, F.row_number().over(w).alias("rank"))
    top = ranked.where(F.col("rank") <= n)
    names = pn.counties(inputs).select("fips", "county")
    return top.join(names, "fips", "left").select("year", "rank", "fips", "county", TOTAL)


def county_year_change(inputs: MortalityInputs) -> DataFrame:
    """Each county-year's deaths against the county's deaths of the year before."""
    county = Window.partitionBy("fips").orderBy("year").rangeBetween(-1, -1)
    return annual_deaths(inputs).withColumn("prior_death", F.sum(TOTAL).over(county)).select(
        "fips", "year", TOTAL, "prior_death", (F.col(TOTAL) - F.col("prior_death")).alias("change"))


def rolling_12_month_deaths(inputs: MortalityInputs) -> DataFrame:
    """Trailing twelve-month deaths per spine row, and whether all 12 months exist."""
    grid = densified_totals(inputs).select(*PANEL_KEYS, TOTAL)
    t = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("fips").orderBy("_t").rangeBetween(-11, 0)
    with_t = grid.withColumn("_t", t)
    return with_t.select(*PANEL_KEYS, TOTAL,
                         F.sum(TOTAL).over(w).alias("trailing_12"),
                         (F.count(F.lit(1)).over(w) == 12).alias("complete"))


def _code_counts(spark: SparkSession, inputs: MortalityInputs, field_name: str,
                 code_set: str) -> DataFrame:
    """Per input year and code of ``code_set``: on-grid opioid deaths whose
    ``field_name`` field contains the code."""
    codes = inputs.codes(code_set)
    recs = pn.screened_cohort(inputs, OPIOID, keep={field_name: field(field_name)})
    recs = co.on_spine(pn.counties(inputs), recs)
    wide = recs.groupBy("year").agg(*[
        F.count_if(contains_any(F.col(field_name), [c])).alias(f"_c{i}")
        for i, c in enumerate(codes)])
    long = wide.select("year", F.explode(F.array(*[
        F.struct(F.lit(c).alias("icdcode"), F.col(f"_c{i}").alias("deaths"))
        for i, c in enumerate(codes)])).alias("_s")).select("year", "_s.icdcode", "_s.deaths")
    grid = spark.createDataFrame([(int(y), c) for y in inputs.years for c in codes],
                                 "year int, icdcode string")
    return grid.join(long, ["year", "icdcode"], "left").fillna(0, subset=["deaths"]) \
        .select("year", "icdcode", "deaths")


def opioid_code_mentions(spark: SparkSession, inputs: MortalityInputs) -> DataFrame:
    return _code_counts(spark, inputs, "contributing", OPIOID)


def underlying_code_counts(spark: SparkSession, inputs: MortalityInputs) -> DataFrame:
    return _code_counts(spark, inputs, "underlying", UNDERLYING)


def late_file_share(inputs: MortalityInputs) -> DataFrame:
    """Per year, the share of on-grid opioid deaths that landed after the year's
    first file."""
    scanned = pn.cohort_scan(inputs, pn.drug_cohort(inputs, OPIOID), every_line=("file_modified",))
    first = scanned.groupBy("year").agg(F.min("file_modified").alias("first_landed"))
    typed = co.screen_fields(pn.cohort_rows(scanned), inputs.state_codes, keep=("file_modified",))
    recs = co.on_spine(pn.counties(inputs), typed)
    # One row per year: always small enough to send to every executor.
    per_year = recs.join(F.broadcast(first), "year", "inner").groupBy("year").agg(
        F.count(F.lit(1)).alias("deaths"),
        F.count_if(F.col("file_modified") > F.col("first_landed")).alias("late_deaths"))
    out = first.where(F.col("year").isNotNull()).join(per_year, "year", "left") \
        .fillna(0, subset=["deaths", "late_deaths"])
    return out.select("year", "first_landed", "deaths", "late_deaths",
                      rate("late_deaths", "deaths").alias("late_share"))


def duplicate_line_report(death_lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct lines, repeated lines and extra copies."""
    per_line = death_lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_n") > 1).alias("repeated_lines"))
    return per_file.select("file_name", "rows", "lines", "repeated_lines",
                           (F.col("rows") - F.col("lines")).alias("extra_copies"))


def approx_county_rate_percentiles(inputs: MortalityInputs, accuracy: int = 10_000) -> DataFrame:
    """Per year: number of rated counties and approximate p50, p90, p99 rates.

    A year without any population has 0 rated counties and NULL rates."""
    pct = F.percentile_approx("death_rate", [0.5, 0.9, 0.99], accuracy)
    agg = annual_county_death_rate(inputs).groupBy("year").agg(
        F.count("death_rate").alias("counties"), pct.alias("_p"))
    return agg.select("year", "counties", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_counties_with_deaths(spark: SparkSession, inputs: MortalityInputs,
                                rsd: float = 0.005) -> DataFrame:
    """Per input year and month, the approximate number of counties with a death.

    A distinct count does not care about copies of a line, so this reads the
    screened on-grid records without removing copies and without the grid:
    one HyperLogLog sketch per task and month, merged after one small
    shuffle. Months without deaths get 0.
    """
    recs = co.on_spine(pn.counties(inputs), pn.screened_cohort(inputs, OPIOID))
    sketch = recs.groupBy("year", "month").agg(
        F.approx_count_distinct("fips", rsd).alias("counties"))
    grid = year_month_grid(spark, inputs.years)
    return grid.join(sketch, ["year", "month"], "left").fillna(0, subset=["counties"]) \
        .select("year", "month", "counties")


def annual_county_panel(inputs: MortalityInputs, spec) -> DataFrame:
    """Per named county and input year: every count column of ``spec`` summed
    over the twelve grid months, the county's state codes, its annual
    population and the annual death rate.

    The sums run over the densified grid, so a county-year has the same
    deaths as its twelve monthly rows (records with impossible months are
    not counted), and the work after the record count is bounded by
    counties x years.
    """
    grid = pn.grid_counts(inputs, pn.screened_cohort(inputs, spec.drug_set), spec.groups,
                          spec.total)
    yearly = grid.groupBy("fips", "year").agg(*[F.sum(c).alias(c) for c in spec.count_columns])
    named = pn.counties(inputs).select("fips", "county", "state").join(yearly, "fips", "inner")
    with_pop = attach_population(named, inputs.population, inputs.state_codes)
    out = with_pop.join(state_codes_by_name(inputs.state_codes), "state", "left")
    return out.select("fips", "county", "state", "state_fips", "state_abbr", "year",
                      *spec.count_columns, "poptot", rate(spec.total).alias("death_rate"))


def national_yearly_demographics(inputs: MortalityInputs, spec) -> DataFrame:
    """Per input year, national sums of every count column of a panel."""
    grid = pn.grid_counts(inputs, pn.screened_cohort(inputs, spec.drug_set), spec.groups,
                          spec.total)
    return grid.groupBy("year").agg(*[F.sum(c).alias(c) for c in spec.count_columns])
