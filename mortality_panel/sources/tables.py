"""The input tables of the mortality jobs, loaded once per job.

:class:`MortalityInputs` bundles the five input tables and lazily computes the
two small driver-side facts every plan needs: the validated code sets and the
list of input years. Both are bounded (tens of codes, one integer per year).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.sources import lookups, records

TABLE_NAMES = ("death_lines", "state_codes", "county_codes", "county_population", "icd_code_sets")


def fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A name for the present state of the input tables.

    It changes when a file is added, removed or written again. Only the files'
    names, sizes and times are read.
    """
    parts = ("file_path", "file_size", "file_modification_time")
    total = 0
    for name in TABLE_NAMES:
        files = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") \
            .select(*[f"_metadata.{p}" for p in parts]).distinct()
        total += int(files.agg(F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))).first()[0] or 0)
    return f"{total % (1 << 64):016x}"


class MortalityInputs:
    """Input tables of one run: death records plus the four lookups."""

    def __init__(self, death_lines: DataFrame, state_codes: DataFrame, county_codes: DataFrame,
                 icd_code_sets: DataFrame, county_population: DataFrame | None = None):
        self.death_lines = death_lines
        self.state_codes = state_codes
        self.county_codes = county_codes
        self.icd_code_sets = icd_code_sets
        self.county_population = county_population

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> MortalityInputs:
        """Read ``<tables_dir>/<name>.parquet`` for each input table."""
        path = tables_dir.rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{path}/{name}.parquet")

        return cls(
            death_lines=records.read_death_lines(spark, f"{path}/death_lines.parquet"),
            state_codes=read("state_codes").select("state_name", "state_fips", "state_abbr"),
            county_codes=read("county_codes"),
            icd_code_sets=read("icd_code_sets"),
            county_population=read("county_population"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, records_dir: str, lookups_dir: str) -> MortalityInputs:
        """Read text record files and ``<lookups_dir>/<name>.csv`` for each lookup.

        Population is left out: the county-month panel of deaths does without.
        """
        codes = lookups.read_csv(spark, f"{lookups_dir}/icd_code_sets.csv")
        return cls(
            death_lines=records.scan_record_files(spark, records_dir),
            state_codes=lookups.read_states_csv(spark, f"{lookups_dir}/state_codes.csv"),
            county_codes=lookups.read_counties_csv(spark, f"{lookups_dir}/county_codes.csv"),
            icd_code_sets=codes.select("code_set", "icdcode", "description"),
        )

    def with_death_lines(self, death_lines: DataFrame) -> MortalityInputs:
        """The same lookups over other record lines (a subset of files, a year)."""
        other = MortalityInputs(death_lines, self.state_codes, self.county_codes,
                                self.icd_code_sets, self.county_population)
        for name in ("code_sets", "counties"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    @cached_property
    def code_sets(self) -> dict[str, tuple[str, ...]]:
        return lookups.collect_code_sets(self.icd_code_sets)

    def codes(self, code_set: str) -> tuple[str, ...]:
        return lookups.require_code_set(self.code_sets, code_set)

    @cached_property
    def counties(self) -> DataFrame:
        """Named counties (the grid's geography), checked for repeated fips."""
        return lookups.checked_counties(self.county_codes)

    @cached_property
    def years(self) -> list[int]:
        """Years of the input lines (reads file names and lines)."""
        return records.input_years(self.death_lines)

    def remember_years(self, lines: DataFrame) -> None:
        """Take the input years from ``lines``, a small table with a ``year``
        column for every input line's year (e.g. a checkpointed scan result),
        instead of scanning the record table for them."""
        if "years" not in self.__dict__:
            self.__dict__["years"] = records.distinct_years(lines)

    @property
    def population(self) -> DataFrame:
        if self.county_population is None:
            raise ValueError("this job needs county population")
        return self.county_population
