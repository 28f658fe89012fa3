"""End-to-end panel plans.

One lazy plan covers all years::

    scan lines -> .txt / non-empty -> year from file name
      -> cause filter -> numeric screens -> broadcast join to states -> fips
      -> drop copies (shuffle on line identity: uniform, narrow rows)
      -> labels -> partial count ==shuffle on (fips, year, month)== final count --+
    counties x years x 12 (explode) -> broadcast join to states ------- left join -+
      -> zero fill -> population join -> rate

Everything after the aggregate is bounded by the spine (counties x years x
12), whatever the number of records. No record passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.layout import field
from mortality_panel.functions.keys import PANEL_KEYS, fips_bymonth, rate, yearmonth
from mortality_panel.operators import cohort as co
from mortality_panel.operators import crosstab as ct
from mortality_panel.operators.geography import (county_month_keys, county_month_spine, densify,
                                                 state_codes_by_name)
from mortality_panel.operators.population import attach_population
from mortality_panel.plans.spec import PanelSpec
from mortality_panel.sources.lookups import BENZODIAZEPINE, OPIOID, UNDERLYING
from mortality_panel.sources.records import candidate_lines
from mortality_panel.session import shared_dir
from mortality_panel.sources.tables import MortalityInputs


def cohort_lines(inputs: MortalityInputs, drug_set: str) -> DataFrame:
    """Input lines (copies not removed) in the cohort of one drug class."""
    lines = candidate_lines(inputs.death_lines)
    return co.select_cohort(lines, inputs.codes(UNDERLYING), inputs.codes(drug_set))


def screened_records(inputs: MortalityInputs, drug_set: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Screened typed records of one cohort, copies not yet removed."""
    return co.screen_records(cohort_lines(inputs, drug_set), inputs.state_codes, keep=keep)


def valid_records(inputs: MortalityInputs, drug_set: str, keep: tuple[str, ...] = (),
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Screened records of one cohort, each (file_name, line_no) once.

    ``columns`` narrows the records to what the caller needs before copies are
    dropped, so the de-duplication shuffle carries only those columns.
    """
    screened = screened_records(inputs, drug_set, keep=keep)
    if columns is not None:
        screened = screened.select("file_name", "line_no", *columns, *keep)
    return co.dedupe_lines(screened)


def drug_cohort(inputs: MortalityInputs, drug_set: str) -> Column:
    """The line is in the cohort of one drug class."""
    return co.underlying_match(inputs.codes(UNDERLYING)) & \
        co.contributing_match(inputs.codes(drug_set))


def cohort_scan(inputs: MortalityInputs, in_cohort: Column,
                keep: dict[str, Column] | None = None,
                every_line: tuple[str, ...] = ()) -> DataFrame:
    """Cohort lines, each once, from one scan that also finds the input years.

    Every input line passes through one projection: a cohort line keeps its
    identity, its raw fields and the ``keep`` columns; any other line keeps
    only its year (and the ``every_line`` columns). Removing repeated rows
    drops copies of cohort lines and collapses the other lines to one row per
    year and task (map-side).

    The result is checkpointed to the cluster's shared checkpoint folder: it
    is small next to the input (narrow cohort rows plus a few year rows),
    it cuts the lineage back to the scan, and both the year list (collected
    from it) and the counts read it, so the record table is scanned once.
    The year list is stored on ``inputs``.

    Returns every row: cohort lines with ``file_name, line_no, year`` and
    their raw fields, and the year-only rows (``file_name`` NULL); see
    :func:`cohort_rows`.
    """
    staged = cohort_stage(inputs, in_cohort, keep, every_line)
    shared_dir(staged.sparkSession)
    once = staged.checkpoint(eager=True)
    inputs.remember_years(once)
    return once


def cohort_stage(inputs: MortalityInputs, in_cohort: Column,
                 keep: dict[str, Column] | None = None,
                 every_line: tuple[str, ...] = ()) -> DataFrame:
    """The lazy plan that :func:`cohort_scan` checkpoints."""
    lines = candidate_lines(inputs.death_lines)
    carried = {"file_name": F.col("file_name"), "line_no": F.col("line_no"),
               **{n: field(n) for n in co.RECORD_FIELDS}, **(keep or {})}
    staged = lines.select("year", *every_line,
                          *[F.when(in_cohort, c).alias(n) for n, c in carried.items()])
    return staged.distinct()


def cohort_rows(scanned: DataFrame) -> DataFrame:
    """The cohort lines of a :func:`cohort_scan` result (year-only rows dropped)."""
    return scanned.where(F.col("file_name").isNotNull())


def screened_cohort(inputs: MortalityInputs, drug_set: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """Typed, screened records of one drug cohort, each line once (one scan).

    ``keep`` adds columns computed from the line (kept on cohort lines).
    """
    raw = cohort_rows(cohort_scan(inputs, drug_cohort(inputs, drug_set), keep))
    return co.screen_fields(raw, inputs.state_codes, keep=tuple(keep or ()))


def counties(inputs: MortalityInputs) -> DataFrame:
    """The panel's counties (named, fips checked unique)."""
    return inputs.counties


def spine(inputs: MortalityInputs) -> DataFrame:
    """Every named county x input year x month with state codes."""
    return county_month_spine(counties(inputs), inputs.state_codes, inputs.years)


# Record columns the recodes read.
LABEL_INPUTS = ("fips", "year", "month", "sex", "age", "race", "hispanic", "edu89", "edu03")


def panel_counts(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Counts of the spec's groups per (fips, year, month), on or off the spine."""
    return ct.crosstab(records, spec.groups, spec.total)


def spine_keys(inputs: MortalityInputs) -> DataFrame:
    """(fips, year, month) of every grid row, numbers only."""
    return county_month_keys(counties(inputs), inputs.years)


def grid_counts(inputs: MortalityInputs, records: DataFrame, groups, total: str | None) -> DataFrame:
    """Counts for every grid row (zero where none), off-grid records dropped.

    Records are counted first (pre-aggregated map-side, one shuffle of at
    most one row per key and task); the grid joined to them is keys only,
    three integers per row, and names and codes are attached afterwards from
    the small lookups.
    """
    counts = ct.crosstab(records, groups, total)
    return densify(spine_keys(inputs), counts, ct.count_columns(groups, total))


def with_grid_attributes(counts: DataFrame, inputs: MortalityInputs) -> DataFrame:
    """Add county name, state, state codes and period keys to grid counts.

    The county list and the crosswalk are small lookups (broadcast joins).
    """
    names = counties(inputs)
    states = state_codes_by_name(inputs.state_codes)
    return (counts.join(names, "fips", "inner").join(states, "state", "left")
            .withColumn("fips_bymonth", fips_bymonth())
            .withColumn("yearmonth", yearmonth()))


def assemble_panel(spine_df: DataFrame, counts: DataFrame | None, inputs: MortalityInputs,
                   spec: PanelSpec) -> DataFrame:
    """Densify counts on the spine, then attach population and rate.

    ``counts`` None gives the spine with every count 0.
    """
    if counts is None:
        panel = spine_df.select("*", *[F.lit(0).cast("long").alias(c) for c in spec.count_columns])
    else:
        panel = densify(spine_df, counts, spec.count_columns)
    if spec.population:
        panel = attach_population(panel, inputs.population, inputs.state_codes)
    if spec.rate:
        panel = panel.withColumn("death_rate", rate(spec.total))
    return panel.select(*spec.columns)


DRUG_FLAGS = {OPIOID: "opioid_match", BENZODIAZEPINE: "benzo_match"}


def build_panel(inputs: MortalityInputs, spec: PanelSpec,
                records: DataFrame | None = None) -> DataFrame:
    """The county-month panel of ``spec`` over all input years.

    ``records`` are screened records of the spec's cohort when already at
    hand (see :func:`screened_drugs`); by default they come from one scan.
    """
    if records is None:
        records = screened_cohort(inputs, spec.drug_set)
    counts = grid_counts(inputs, records, spec.groups, spec.total)
    panel = with_grid_attributes(counts, inputs)
    if spec.population:
        panel = attach_population(panel, inputs.population, inputs.state_codes)
    if spec.rate:
        panel = panel.withColumn("death_rate", rate(spec.total))
    return panel.select(*spec.columns)


def screened_drugs(inputs: MortalityInputs, drug_sets: tuple[str, ...] = (OPIOID, BENZODIAZEPINE)
                   ) -> DataFrame:
    """Screened records of several drug cohorts from one scan, with a flag per
    drug class (``opioid_match``, ``benzo_match``); a line in two cohorts is one
    record with both flags."""
    flags = {DRUG_FLAGS[d]: co.contributing_match(inputs.codes(d)) for d in drug_sets}
    any_drug = None
    for flag in flags.values():
        any_drug = flag if any_drug is None else any_drug | flag
    cohort = co.underlying_match(inputs.codes(UNDERLYING)) & any_drug
    raw = cohort_rows(cohort_scan(inputs, cohort, flags))
    return co.screen_fields(raw, inputs.state_codes, keep=tuple(flags))


def build_panels(inputs: MortalityInputs, specs) -> dict:
    """Several panels from one scan and one de-duplication of the records."""
    drugs = tuple(dict.fromkeys(s.drug_set for s in specs))
    records = screened_drugs(inputs, drugs)
    return {s: build_panel(inputs, s, records.where(F.col(DRUG_FLAGS[s.drug_set])))
            for s in specs}


def sort_panel(panel: DataFrame) -> DataFrame:
    """Published order: ascending fips, year, month, compared as numbers."""
    return panel.orderBy(*[F.col(k).asc() for k in PANEL_KEYS])
