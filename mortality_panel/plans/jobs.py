"""Named jobs: each takes a Spark session and the folder holding the input
tables (``death_lines``, ``state_codes``, ``county_codes``,
``county_population``, ``icd_code_sets`` as ``<name>.parquet``) and returns a
DataFrame. Jobs that must write (quarantine, yearly outputs, incremental
tables) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.functions import recodes
from mortality_panel.functions.keys import PANEL_KEYS, rate
from mortality_panel.functions.layout import parse_fields
from mortality_panel.operators import cohort as co
from mortality_panel.operators import crosstab as ct
from mortality_panel.operators import population as pop
from mortality_panel.operators import geography as geo
from mortality_panel.plans import analysis as an
from mortality_panel.plans import (change_points, checks, clusters, disclosure, history, incremental,
                                   label_store, life_table, nowcast, quality, rate_change, seasons,
                                   surveillance)
from mortality_panel.plans import panel as pn
from mortality_panel.plans import spec as sp
from mortality_panel.session import lasting_work_dir, new_work_dir
from mortality_panel.sources import lookups, records
from mortality_panel.sources.lookups import BENZODIAZEPINE, OPIOID
from mortality_panel.sources.panel_files import read_csv_records
from mortality_panel.sources.tables import MortalityInputs, fingerprint


def _inputs(spark: SparkSession, tables_dir: str) -> MortalityInputs:
    return MortalityInputs.from_dir(spark, tables_dir)


# Raised when the layout of stores changes, so a store of an earlier layout is left alone.
STORE_LAYOUT = 2


def _store(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The job's store: the same on every run over the same input files."""
    return lasting_work_dir(spark, f"{job}-{STORE_LAYOUT}-{fingerprint(spark, tables_dir)}")


# ------------------------------------------------------------------ input lines

def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input lines: lines of .txt files, each file line once, year from the name."""
    return records.record_lines(_inputs(spark, tables_dir).death_lines) \
        .select(*records.LINE_COLUMNS)


def input_file_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files with the year each supplies and its number of lines."""
    return records.input_files(_inputs(spark, tables_dir).death_lines)


def record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input line cut into its raw fixed-width fields, untrimmed."""
    return parse_fields(records.candidate_lines(_inputs(spark, tables_dir).death_lines)).distinct()


def cause_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each input line flagged for an overdose cause and each drug class."""
    inp = _inputs(spark, tables_dir)
    flags = co.cause_flags(records.candidate_lines(inp.death_lines), inp.codes(lookups.UNDERLYING),
                           inp.codes(OPIOID), inp.codes(BENZODIAZEPINE))
    return co.dedupe_lines(flags)


def flag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input year: lines, and lines with each cause flag on its own."""
    flags = cause_flags(spark, tables_dir)
    return flags.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("underlying_match").alias("underlying"),
        F.count_if("opioid_match").alias("opioid"), F.count_if("benzo_match").alias("benzo"))


# ------------------------------------------------------------------ lookups

def code_set_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICD-10 code lists, validated (no empty set, no blank code)."""
    inp = _inputs(spark, tables_dir)
    for name in lookups.CODE_SETS:
        inp.codes(name)
    return lookups.code_set_members(inp.icd_code_sets)


def state_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.state_crosswalk(_inputs(spark, tables_dir).state_codes)


def panel_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.panel_counties(_inputs(spark, tables_dir).county_codes)


def population_by_county_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.population_by_county_year(_inputs(spark, tables_dir).population)


def population_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(spark, tables_dir)
    return lookups.population_by_state(inp.state_codes, inp.population)


# ------------------------------------------------------------------ cohorts and screens

def _cohort(spark: SparkSession, tables_dir: str, drug: str) -> DataFrame:
    lines = pn.cohort_lines(_inputs(spark, tables_dir), drug)
    return co.dedupe_lines(lines.select("file_name", "line_no", "year", "line"))


def opioid_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdose lines whose contributing causes mention an opioid."""
    return _cohort(spark, tables_dir, OPIOID)


def benzo_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdose lines whose contributing causes mention a benzodiazepine."""
    return _cohort(spark, tables_dir, BENZODIAZEPINE)


def valid_opioid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened opioid records with the county code resolved to fips."""
    return pn.valid_records(_inputs(spark, tables_dir), OPIOID).select(*co.RECORD_COLUMNS)


def valid_benzo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened benzodiazepine records with the county code resolved to fips."""
    return pn.valid_records(_inputs(spark, tables_dir), BENZODIAZEPINE).select(*co.RECORD_COLUMNS)


def education_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.education_flags(valid_opioid_records(spark, tables_dir))


def cohort_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid cohort lines that are not counted, with the first failing reason."""
    return quality.rejected_lines(_inputs(spark, tables_dir), OPIOID)


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected opioid cohort lines per year and reason; the lines are quarantined."""
    return quality.quality_report(_inputs(spark, tables_dir), OPIOID,
                                  new_work_dir(spark, "quarantine"))


def off_spine_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened opioid deaths per county-month that is not on the grid."""
    inp = _inputs(spark, tables_dir)
    counts = an.opioid_counts(inp)
    named = pn.counties(inp).select("fips", F.lit(True).alias("_named"))
    joined = counts.join(named, "fips", "left")
    on_grid = F.col("_named").isNotNull() & F.col("month").between(1, 12) & F.col("year").isNotNull()
    return joined.where(~on_grid).select(*PANEL_KEYS, F.col(an.TOTAL).alias("deaths"))


# ------------------------------------------------------------------ counts and labels

def _valid_opioid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pn.valid_records(_inputs(spark, tables_dir), OPIOID, columns=pn.LABEL_INPUTS)


def opioid_deaths_by_county_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.county_month_crosstab(_valid_opioid(spark, tables_dir), [], an.TOTAL)


def deaths_by_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = _valid_opioid(spark, tables_dir).select("year", recodes.month_name().alias("month_name"))
    return named.where(F.col("month_name").isNotNull()).groupBy("year", "month_name") \
        .agg(F.count(F.lit(1)).alias("deaths"))


def _crosstab(group: ct.CountGroup):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return ct.county_month_crosstab(_valid_opioid(spark, tables_dir), [group])
    return job


hispanic_crosstab = _crosstab(ct.HISPANIC)
race_crosstab = _crosstab(ct.RACE)
race_exclusive_crosstab = _crosstab(ct.RACE_EXCLUSIVE)
age_crosstab = _crosstab(ct.AGE)
sex_crosstab = _crosstab(ct.SEX)
race_sex_crosstab = _crosstab(ct.RACE_SEX)
race_sex_exclusive_crosstab = _crosstab(ct.RACE_SEX_EXCLUSIVE)
education_crosstab = _crosstab(ct.EDUCATION)


def demographic_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All demographic counts of opioid deaths per county-month in one table."""
    groups = [ct.RACE, ct.HISPANIC, ct.SEX, ct.RACE_SEX, ct.AGE, ct.EDUCATION]
    return ct.county_month_crosstab(_valid_opioid(spark, tables_dir), groups, an.TOTAL)


def _labels(group: ct.CountGroup):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return ct.label_records(_valid_opioid(spark, tables_dir), group)
    return job


hispanic_labels = _labels(ct.HISPANIC)
race_labels = _labels(ct.RACE)
race_exclusive_labels = _labels(ct.RACE_EXCLUSIVE)
age_labels = _labels(ct.AGE)
sex_labels = _labels(ct.SEX)
race_sex_labels = _labels(ct.RACE_SEX)
race_sex_exclusive_labels = _labels(ct.RACE_SEX_EXCLUSIVE)
education_labels = _labels(ct.EDUCATION)


# ------------------------------------------------------------------ grid and population

def county_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pn.spine(_inputs(spark, tables_dir))


def densified_opioid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.densified_totals(_inputs(spark, tables_dir)) \
        .select(*PANEL_KEYS, "fips_bymonth", an.TOTAL)


def spine_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(spark, tables_dir)
    grid = pop.attach_population(pn.spine(inp), inp.population, inp.state_codes)
    return grid.select(*PANEL_KEYS, "state", "state_fips", "state_abbr", "poptot")


def opioid_death_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(spark, tables_dir)
    grid = pop.attach_population(an.densified_totals(inp), inp.population, inp.state_codes)
    return grid.select(*PANEL_KEYS, an.TOTAL, "poptot", rate(an.TOTAL).alias("death_rate"))


def unmatched_county_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named counties whose state name misses the crosswalk (no state codes)."""
    inp = _inputs(spark, tables_dir)
    return geo.unmatched_county_states(pn.counties(inp), inp.state_codes)


def population_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(spark, tables_dir)
    return pop.coverage_gaps(an.county_years(inp), inp.population, inp.state_codes)


def population_join_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(spark, tables_dir)
    return pop.join_rejects(inp.population, inp.state_codes, pn.counties(inp), inp.years)


# ------------------------------------------------------------------ panels

def _published(spark: SparkSession, tables_dir: str, panel: str) -> DataFrame:
    """Write a panel per input year and combined, and return it."""
    return incremental.publish_panel(_inputs(spark, tables_dir), panel, new_work_dir(spark, "panel"))


def opioid_county_month_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid deaths by race, Hispanic origin and age on every county-month."""
    return _published(spark, tables_dir, sp.OPIOID_COUNTY_MONTH)


def county_month_totals_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pn.sort_panel(pn.build_panel(_inputs(spark, tables_dir), sp.OPIOID_COUNTY_MONTH))


def opioid_rate_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid deaths by every group, with population and the monthly rate."""
    return _published(spark, tables_dir, sp.OPIOID_RATE)


def benzo_county_month_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, sp.BENZO)


def benzo_exclusive_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, sp.BENZO_EXCLUSIVE)


def published_panel_file(spark: SparkSession, records_dir: str, lookups_dir: str) -> DataFrame:
    """Turn text record files and CSV lookups into one CSV file for spreadsheets.

    Returns the records of the published file.
    """
    inputs = MortalityInputs.from_files(spark, records_dir, lookups_dir)
    return read_csv_records(spark, incremental.publish_file(
        inputs, sp.OPIOID_COUNTY_MONTH, new_work_dir(spark, "published-panel")))


def panel_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each county-month's opioid death count, as files landed."""
    return history.panel_versions(_inputs(spark, tables_dir))


def yearly_panel_append(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Build the rate panel per year, read the yearly outputs back and stack them."""
    return incremental.yearly_append(_inputs(spark, tables_dir), sp.OPIOID_RATE,
                                     store or _store(spark, tables_dir, "yearly-append"))


def late_file_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Build the rate panel from early files, then upsert the later files.

    A later run merges only the files that the store lacks.
    """
    inp = _inputs(spark, tables_dir)
    store = store or _store(spark, tables_dir, "late-upsert")
    cutoff = incremental.default_cutoff(inp)
    return incremental.upsert_late_files(inp, sp.OPIOID_RATE, store, cutoff)


def resumable_panel_build(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Build the rate panel one committed year at a time.

    A run after a stop builds only the years that the store lacks.
    """
    return incremental.resumable_build(_inputs(spark, tables_dir), sp.OPIOID_RATE,
                                       store or _store(spark, tables_dir, "resumable"))


# ------------------------------------------------------------------ analyses

def annual_county_death_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.annual_county_death_rate(_inputs(spark, tables_dir))


def annual_county_rate_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual county rates per 100,000 with 95% Poisson limits and a reliability flag."""
    return an.annual_county_rate_ci(_inputs(spark, tables_dir))


def state_year_death_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid deaths, population and rate per 100,000 per state and year."""
    return an.state_year_death_rate(_inputs(spark, tables_dir))


def annual_county_opioid_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opioid rate panel summed to county-years: every group, population, annual rate."""
    return an.annual_county_panel(_inputs(spark, tables_dir), sp.OPIOID_RATE)


def suppressed_rate_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opioid rate panel for public release: counts 1-9 and their rates withheld."""
    panel = pn.build_panel(_inputs(spark, tables_dir), sp.OPIOID_RATE)
    return an.suppress_small_cells(panel, sp.OPIOID_RATE)


def state_month_opioid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.state_month_totals(_inputs(spark, tables_dir))


def national_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.national_monthly_series(spark, _inputs(spark, tables_dir))


def top_counties_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_counties_by_year(_inputs(spark, tables_dir))


def county_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.county_year_change(_inputs(spark, tables_dir))


def rolling_12_month_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.rolling_12_month_deaths(_inputs(spark, tables_dir))


def drug_co_involvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.drug_co_involvement(_inputs(spark, tables_dir))


def opioid_code_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.opioid_code_mentions(spark, _inputs(spark, tables_dir))


def underlying_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.underlying_code_counts(spark, _inputs(spark, tables_dir))


def national_yearly_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.national_yearly_demographics(_inputs(spark, tables_dir), sp.OPIOID_RATE)


def late_file_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_file_share(_inputs(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.duplicate_line_report(_inputs(spark, tables_dir).death_lines)


def panel_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count violations of the panel laws; the job fails if any law is broken."""
    return checks.check_panels(_inputs(spark, tables_dir), fail=True)


def approx_county_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_county_rate_percentiles(_inputs(spark, tables_dir))


def approx_counties_with_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_counties_with_deaths(spark, _inputs(spark, tables_dir))


# ------------------------------------------------------------------ surveillance

def age_adjusted_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual county rates with the age structure of the standard population."""
    return surveillance.age_adjusted_rate(
        _inputs(spark, tables_dir), spark.read.parquet(f"{tables_dir}/county_age_population.parquet"),
        spark.read.parquet(f"{tables_dir}/standard_population.parquet"))


def drug_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.drug_combinations(_inputs(spark, tables_dir))


def unspecified_drug_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.unspecified_drug_correction(_inputs(spark, tables_dir))


def smoothed_county_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.smoothed_county_rates(_inputs(spark, tables_dir))


def exact_poisson_rate_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.exact_poisson_rate_ci(_inputs(spark, tables_dir))


def county_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.county_rate_trend(_inputs(spark, tables_dir))


def death_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveillance.death_spike_alerts(_inputs(spark, tables_dir))


def nowcast_recent_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported opioid deaths per state and month, and how many to expect in the end."""
    return nowcast.nowcast_deaths(_inputs(spark, tables_dir))


def cause_deleted_life_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life expectancy per state and the years of it lost to drug overdoses."""
    return life_table.cause_deleted_life_table(
        _inputs(spark, tables_dir), spark.read.parquet(f"{tables_dir}/county_age_population.parquet"))


def hierarchical_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly opioid deaths of counties, states and the nation, no small count revealed."""
    return disclosure.protected_opioid_deaths(_inputs(spark, tables_dir))


def county_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of months in which a county kept one opioid death rate."""
    return change_points.county_change_points(_inputs(spark, tables_dir))


def emerging_cluster_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most unusual run of months of every state, with its significance."""
    return clusters.emerging_clusters(_inputs(spark, tables_dir))


def rate_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change of state death rates, split into ageing and risk within ages."""
    return rate_change.rate_change_decomposition(
        _inputs(spark, tables_dir), spark.read.parquet(f"{tables_dir}/county_age_population.parquet"))


def seasonal_death_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly opioid deaths per state as trend, season and remainder."""
    return seasons.seasonal_death_series(_inputs(spark, tables_dir))


def record_bitmap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cross-table of opioid deaths by state, year, race, sex and age, from stored labels."""
    return label_store.every_cross_table(_inputs(spark, tables_dir))
