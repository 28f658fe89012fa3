"""A small hand-written set of death records, each aimed at one rule.

Fields are placed at literal 1-based positions (not through the layout under
test), so an off-by-one in the layout cannot cancel out. All places, codes and
people are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

LINE_WIDTH = 490
ALL_2018 = "MULT2018US.AllCnty.txt"
ALL_2017 = "MULT2017US.AllCnty.txt"


def make_line(state, county, month, sex, age, race, hisp, edu89, edu03, underlying,
              contributing, contributing_at=150, width=LINE_WIDTH) -> str:
    chars = [" "] * LINE_WIDTH

    def put(pos: int, text: str) -> None:
        for i, ch in enumerate(text):
            chars[pos - 1 + i] = ch

    put(33, state)
    put(35, county)
    put(61, edu89)
    put(63, edu03)
    put(65, month)
    put(69, sex)
    put(79, age)
    put(146, underlying)
    put(contributing_at, contributing)
    put(450, race)
    put(488, hisp)
    return "".join(chars)[:width]


# (file, state, county, month, sex, age, race, hisp, edu89, edu03, underlying, contributing)
RECORDS = [
    (ALL_2018, "AL", "001", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "001", "01", "F", "06", "1", "5", "16", " ", "X44 ", "T402 T424"),
    (ALL_2018, "AL", "001", "01", "M", "12", "3", "8", "  ", " ", "Y12 ", "T404 T401 T424"),
    (ALL_2018, "AL", "001", "01", "U", "13", "2", "7", "17", "1", "X640", "T403"),
    (ALL_2018, "AL", "003", "02", "F", "04", "4", "9", "99", " ", "X85 ", "T424"),
    (ALL_2018, "WY", "045", "12", "M", "07", "2", "0", "  ", "8", "X40 ", "T406"),
    (ALL_2017, "AL", "001", "06", "F", "11", "1", "6", "08", " ", "X60 ", "T400"),
    (ALL_2018, "AL", "001", "01", "M", "05", "1", "6", "  ", "3", "I219", "T401"),
    (ALL_2018, "AL", "001", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T405"),
    (ALL_2018, "PR", "001", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "A1 ", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "999", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "001", "13", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "001", "01", "M", " 5", "1", "6", "  ", "3", "X42 ", "T401"),
    (ALL_2018, "AL", "001", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401"),
]
TRUNCATED = 14      # index of the record cut to 445 characters
FAR_END = 5         # index of the record whose contributing codes start at 440

STATES = [("Alabama", 1, "AL"), ("Wyoming", 56, "WY")]
COUNTIES = [(1001, "County A", "Alabama"), (1003, "County B", "Alabama"),
            (56045, "County C", "Wyoming")]
POPULATION = [("AL", 1001, 2004, 40000), ("AL", 1001, 2017, 50000), ("AL", 1001, 2018, 50000),
              ("AL", 1003, 2018, 0)]
UNDERLYING = ["X40", "X41", "X42", "X43", "X44", "X60", "X61", "X62", "X63", "X64", "X85",
              "Y10", "Y11", "Y12", "Y13", "Y14"]
OPIOID = ["T400", "T401", "T402", "T403", "T404", "T406"]
BENZO = ["T424"]

LANDED = {ALL_2017: dt.datetime(2018, 10, 1, 8, 0, 0), ALL_2018: dt.datetime(2019, 10, 1, 8, 0, 0),
          "MULT2018US.AllCnty.txt.part": dt.datetime(2019, 9, 30, 8, 0, 0)}


def record_lines() -> list[tuple[str, int, str]]:
    """(file_name, line_no, line) of the fixture, with a blank line and a
    record in a file that is not input."""
    out = []
    for i, (fname, *fields) in enumerate(RECORDS):
        width = 445 if i == TRUNCATED else LINE_WIDTH
        at = 440 if i == FAR_END else 150
        out.append((fname, 10 * (i + 1), make_line(*fields, contributing_at=at, width=width)))
    out.append((ALL_2018, 1000, ""))
    out.append(("MULT2018US.AllCnty.txt.part", 10, out[0][2]))
    return out


def death_lines_rows():
    return [(f, n, line, LANDED[f]) for f, n, line in record_lines()]


def write_tables(spark: SparkSession, folder: str, extra_lines=()) -> str:
    """Write the fixture as the five input tables (parquet) under ``folder``."""
    rows = death_lines_rows() + list(extra_lines)
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string, file_modified timestamp") \
        .write.parquet(os.path.join(folder, "death_lines.parquet"))
    spark.createDataFrame(STATES, "state_name string, state_fips int, state_abbr string") \
        .write.parquet(os.path.join(folder, "state_codes.parquet"))
    spark.createDataFrame(COUNTIES, "fips int, county string, state string") \
        .write.parquet(os.path.join(folder, "county_codes.parquet"))
    spark.createDataFrame(POPULATION, "state_abbr string, fips int, year int, poptot bigint") \
        .write.parquet(os.path.join(folder, "county_population.parquet"))
    codes = ([("underlying", c, "made-up description") for c in UNDERLYING]
             + [("opioid", c, "made-up description") for c in OPIOID]
             + [("benzodiazepine", c, "made-up description") for c in BENZO])
    spark.createDataFrame(codes, "code_set string, icdcode string, description string") \
        .write.parquet(os.path.join(folder, "icd_code_sets.parquet"))
    return folder


def write_text_files(folder: str) -> str:
    """Write the fixture as raw record files, one per file name."""
    by_file: dict[str, list[str]] = {}
    for fname, _, line in record_lines():
        by_file.setdefault(fname, []).append(line)
    for fname, lines in by_file.items():
        with open(os.path.join(folder, fname), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return folder
