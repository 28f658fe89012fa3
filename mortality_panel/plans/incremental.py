"""Incremental panel builds: yearly outputs, late-file upserts, resumable runs.

All three keep their state in a folder of committed outputs (see
:mod:`mortality_panel.sources.panel_files`): data is written to a fresh
folder and published by appending to a commit log, so a stopped run leaves
nothing half-visible and a rerun never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.keys import PANEL_KEYS, rate
from mortality_panel.plans import panel as pn
from mortality_panel.plans.spec import PanelSpec
from mortality_panel.sources import panel_files as pf
from mortality_panel.sources.records import candidate_lines, is_record_file
from mortality_panel.functions.keys import year_from_file_name
from mortality_panel.sources.tables import MortalityInputs


def _year_part(year: int) -> str:
    return f"panel_year={int(year)}"


# ------------------------------------------------------------------ yearly outputs

def write_yearly(panel: DataFrame, root: str, years: list[int], fmt: str = "csv") -> str:
    """Write one output per year, all in one job; a rerun of a year supersedes it.

    Returns the attempt id.
    """
    dated = panel.where(F.col("year").isin(list(years))).withColumn("panel_year", F.col("year"))
    return pf.write_parts(dated.repartition(max(1, len(years)), "panel_year"), root, "panel_year",
                          [_year_part(y) for y in years], fmt)


def read_yearly(spark, root: str, years: list[int], spec: PanelSpec, fmt: str = "csv") -> DataFrame:
    """Read the yearly outputs back, aligned by column name, and stack them."""
    return pf.read_parts(spark, root, [_year_part(y) for y in years], fmt, spec.columns)


def yearly_append(inputs: MortalityInputs, spec: PanelSpec, root: str, fmt: str = "csv") -> DataFrame:
    """Build the panel, write it per year, read the years back, write the combined table.

    Yearly outputs live under ``root/yearly`` and the combined table under
    ``root/combined``, so a rerun cannot read the combined table as input.
    """
    spark = inputs.death_lines.sparkSession
    panel = pn.build_panel(inputs, spec)  # its scan also finds the input years
    write_yearly(panel, f"{root}/yearly", inputs.years, fmt)
    stacked = read_yearly(spark, f"{root}/yearly", inputs.years, spec, fmt)
    pf.write_combined(stacked, f"{root}/combined", len(inputs.years), fmt)
    return pf.read_parts(spark, f"{root}/combined", ["combined"], fmt, spec.columns)


def publish_panel(inputs: MortalityInputs, spec: PanelSpec, root: str) -> DataFrame:
    """Build the panel once, store it per year and write the combined table as CSV.

    Returns the stored years. They are kept as parquet, so the combined table and the
    caller read them without parsing text.
    """
    spark = inputs.death_lines.sparkSession
    panel = pn.build_panel(inputs, spec)  # its scan also finds the input years
    if not inputs.years:  # no records, no rows
        return panel
    yearly = f"{root}/yearly"
    attempt = write_yearly(panel, yearly, inputs.years, "parquet")
    stored = spark.read.schema(panel.schema).parquet(
        *[pf.part_path(yearly, _year_part(y), attempt) for y in inputs.years])
    pf.write_combined(stored, f"{root}/combined", len(inputs.years))
    return stored


def publish_file(inputs: MortalityInputs, spec: PanelSpec, root: str) -> str:
    """Build the panel, write one output per year, and publish all as one CSV file.

    Returns the path of the published file's folder; see
    :func:`mortality_panel.sources.panel_files.write_single_csv`.
    """
    spark = inputs.death_lines.sparkSession
    panel = pn.build_panel(inputs, spec)  # its scan also finds the input years
    write_yearly(panel, f"{root}/yearly", inputs.years)
    return pf.write_single_csv(read_yearly(spark, f"{root}/yearly", inputs.years, spec),
                               f"{root}/published")


# ------------------------------------------------------------------ late files

# A file may land in several parts, so a part is known by its file's name and its landing time.
LANDING = ("file_name", "file_modified")
FILES_SCHEMA = "file_name string, file_modified timestamp, version long, attempt string"


def _files_log(root: str) -> str:
    return f"{root}/_merged_files"


def _version_part(version: int) -> str:
    return f"version={version}"


def current_version(spark, root: str) -> int | None:
    versions = [int(p.split("=")[1]) for p in pf.committed(spark, root) if p.startswith("version=")]
    return max(versions) if versions else None


def read_table(spark, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise ValueError(f"no committed panel table under {root}")
    part = _version_part(version)
    return pf.read_part(spark, root, part, pf.committed(spark, root)[part])


def merged_files(spark, root: str) -> DataFrame:
    """Landed files that are part of a committed version of the table."""
    try:
        log = spark.read.schema(FILES_SCHEMA).parquet(_files_log(root))
    except Exception as err:  # no file has been merged yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], FILES_SCHEMA)
        raise
    published = [(int(p.split("=")[1]), a) for p, a in pf.committed(spark, root).items()
                 if p.startswith("version=")]
    if not published:
        return spark.createDataFrame([], FILES_SCHEMA)
    keys = spark.createDataFrame(published, "version long, attempt string")
    return log.join(keys, ["version", "attempt"], "left_semi")


def _commit_version(table: DataFrame, files: DataFrame, root: str, version: int) -> None:
    """Write the table version and its file list, then publish the version."""
    spark = table.sparkSession
    attempt = pf.write_part(table, root, _version_part(version))
    files.select(*LANDING, F.lit(version).cast("long").alias("version"),
                 F.lit(attempt).alias("attempt")).distinct() \
        .write.mode("append").parquet(_files_log(root))
    pf.commit(spark, root, _version_part(version), attempt, table.columns)


def _landed_files(death_lines: DataFrame) -> DataFrame:
    return death_lines.where(is_record_file()).select(*LANDING).distinct()


def upsert_files(inputs: MortalityInputs, spec: PanelSpec, root: str) -> DataFrame:
    """Merge what landed and is not yet part of the stored panel table.

    Counts of new files are added to the affected county-month rows; a year
    first seen adds its whole grid; other rows keep their values. The new
    version is published atomically with the list of files it contains.
    Without new files the stored table stays as it is.
    """
    spark = inputs.death_lines.sparkSession
    version = current_version(spark, root)
    done = merged_files(spark, root).select(*LANDING)
    new_files = _landed_files(inputs.death_lines).join(done, list(LANDING), "left_anti")
    if version is not None and new_files.isEmpty():
        return read_table(spark, root)
    new_lines = inputs.death_lines.join(done, list(LANDING), "left_anti")
    delta_inputs = inputs.with_death_lines(new_lines)
    counts = pn.panel_counts(pn.valid_records(delta_inputs, spec.drug_set,
                                              columns=pn.LABEL_INPUTS), spec)

    if version is None:
        table = pn.assemble_panel(pn.spine(delta_inputs), counts, delta_inputs, spec)
        _commit_version(table, new_files, root, 0)
        return read_table(spark, root)

    old = read_table(spark, root)
    old_years = {r["year"] for r in old.select("year").distinct().collect()}
    fresh_years = [y for y in delta_inputs.years if y not in old_years]
    base = old
    if fresh_years:
        fresh_spine = pn.county_month_spine(pn.counties(inputs), inputs.state_codes, fresh_years)
        base = old.unionByName(pn.assemble_panel(fresh_spine, None, inputs, spec))
    count_cols = spec.count_columns
    delta = counts.select(*PANEL_KEYS, *[F.col(c).alias(f"_d_{c}") for c in count_cols])
    joined = base.join(delta, list(PANEL_KEYS), "left")
    updated = joined.select(*[
        (F.col(c) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).alias(c) if c in count_cols
        else F.col(c) for c in spec.columns if c != "death_rate"])
    if spec.rate:
        updated = updated.withColumn("death_rate", rate(spec.total))
    _commit_version(updated.select(*spec.columns), new_files, root, version + 1)
    return read_table(spark, root)


def default_cutoff(inputs: MortalityInputs):
    """Median landing time of the input files: about half the files land later."""
    per_file = candidate_lines(inputs.death_lines).groupBy("file_name") \
        .agg(F.max("file_modified").alias("landed"))
    return per_file.agg(F.percentile_approx("landed", 0.5).alias("t")).first()["t"]


def upsert_late_files(inputs: MortalityInputs, spec: PanelSpec, root: str, cutoff) -> DataFrame:
    """Build the table from files landed by ``cutoff``, then merge the later ones."""
    early = inputs.with_death_lines(inputs.death_lines.where(F.col("file_modified") <= F.lit(cutoff)))
    upsert_files(early, spec, root)
    return upsert_files(inputs, spec, root)


# ------------------------------------------------------------------ resumable build

def resumable_build(inputs: MortalityInputs, spec: PanelSpec, root: str, fmt: str = "parquet",
                    stop_after: int | None = None) -> DataFrame:
    """Build and commit the panel one input year at a time.

    Years already committed are skipped; a year whose commit did not finish
    is rebuilt in full into a fresh folder. Readers see committed years only.
    The records of the remaining years are scanned once per run (into the shared
    checkpoint folder), and each year is counted and committed from that checkpoint.
    ``stop_after`` ends the run after that many new commits (to exercise a
    restart).
    """
    spark = inputs.death_lines.sparkSession
    done = pf.committed(spark, root)
    todo = [y for y in inputs.years if _year_part(y) not in done]
    if stop_after is not None:
        todo = todo[:stop_after]
    if todo:
        remaining = inputs.with_death_lines(
            inputs.death_lines.where(year_from_file_name().isin(todo)))
        records = pn.screened_cohort(remaining, spec.drug_set)
        for year in todo:
            one_year = _single_year(inputs, year)
            year_records = records.where(F.col("year") == F.lit(int(year)))
            pf.write_committed(pn.build_panel(one_year, spec, year_records), root,
                               _year_part(year), fmt)
    return read_yearly(spark, root, inputs.years, spec, fmt)


def _single_year(inputs: MortalityInputs, year: int) -> MortalityInputs:
    """The inputs restricted to one known input year (no scan needed)."""
    one = inputs.with_death_lines(
        inputs.death_lines.where(year_from_file_name() == F.lit(int(year))))
    one.__dict__["years"] = [int(year)]
    return one
