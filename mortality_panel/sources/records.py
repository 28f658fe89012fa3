"""Death-record lines: the raw input of every job.

Records arrive as yearly fixed-width text files. They are read either as
text files (:func:`scan_record_files`) or from a landed table with one row
per file line (``file_name, line_no, line, file_modified``). Both give the
same columns, so every job downstream works on either.

Input rules:

* only files whose name ends in ``.txt`` (exactly, lower case) are input;
  ``.txt.part`` and ``.TXT`` files are still landing or misnamed;
* empty lines are skipped; lines of only spaces are kept (they match no cause);
* the year of death is characters 5-8 of the file name (``MULT2018US...``);
* a row repeated with the same ``file_name`` and ``line_no`` is one line.

De-duplication is a shuffle of the whole input, so the jobs do not run
:func:`record_lines` first. Copies are identical rows, so any filter on a
line's content commutes with de-duplication: the jobs filter and narrow the
records first and drop copies afterwards, on a few small columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.functions.keys import year_from_file_name

RECORD_SUFFIX = ".txt"
LINE_COLUMNS = ("file_name", "line_no", "year", "line", "file_modified")


def read_death_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed record table (parquet) with one row per file line."""
    return spark.read.parquet(path).select("file_name", "line_no", "line", "file_modified")


def scan_record_files(spark: SparkSession, path: str, glob: str = "*" + RECORD_SUFFIX) -> DataFrame:
    """Read raw record files of a directory as a table of lines.

    ``pathGlobFilter`` keeps only ``*.txt`` files, so nothing else is listed
    or read. ``file_name`` and ``file_modified`` come from the file metadata.
    A physical line is its own record, so ``line_no`` only has to be unique:
    it is a per-scan id, and whole lines are read (a tab is just a character).
    """
    raw = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def is_record_file(col: str = "file_name") -> F.Column:
    """The file is record input: its name ends in '.txt' exactly."""
    return F.col(col).endswith(RECORD_SUFFIX)


def candidate_lines(death_lines: DataFrame) -> DataFrame:
    """Input lines with their year, copies not yet removed.

    Jobs start here and drop copies after narrowing (see module docstring).
    """
    return (death_lines
            .where(is_record_file() & (F.col("line") != F.lit("")))
            .select("file_name", "line_no", year_from_file_name().alias("year"), "line",
                    "file_modified"))


def record_lines(death_lines: DataFrame) -> DataFrame:
    """Input lines, each (file_name, line_no) once, with the year of the file."""
    return candidate_lines(death_lines).distinct()


def input_files(death_lines: DataFrame) -> DataFrame:
    """Per input file: the year it supplies, its number of lines, its landing time."""
    return (candidate_lines(death_lines)
            .groupBy("file_name")
            .agg(F.first("year").alias("year"),
                 F.count_distinct("line_no").alias("lines"),
                 F.max("file_modified").alias("file_modified"))
            .select("file_name", "year", "lines", "file_modified"))


def input_years(death_lines: DataFrame) -> list[int]:
    """Distinct years of the input lines, ascending.

    The result is one small integer per year (a year has four digits), so it
    is safe to bring to the driver and fold into the spine as a literal list.
    Only ``file_name`` and ``line`` are read; no copy removal is needed for a
    set of years.
    """
    return distinct_years(candidate_lines(death_lines))


def distinct_years(lines: DataFrame) -> list[int]:
    """Distinct non-null values of the ``year`` column, ascending."""
    years = lines.where(F.col("year").isNotNull()).select("year").distinct().collect()
    return sorted(r["year"] for r in years)
