"""Incremental builds equal the one-shot panel, survive restarts and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import golden
from mortality_panel.plans import incremental, panel, spec
from mortality_panel.sources import panel_files as pf
from mortality_panel.sources.tables import MortalityInputs

# A supplement file of 2018 landing a year later, and a file of a year that
# only appears late (2019); the records are made up for the test.
SUPP_2018 = "MULT2018US.Supp01.txt"
ALL_2019 = "MULT2019US.AllCnty.txt"
LATE = [
    (SUPP_2018, 10, golden.make_line("AL", "001", "01", "F", "07", "2", "7", "12", " ",
                                     "X42 ", "T401"), dt.datetime(2020, 5, 1)),
    (SUPP_2018, 20, golden.make_line("AL", "003", "02", "M", "08", "1", "6", "  ", "4",
                                     "Y14 ", "T406"), dt.datetime(2020, 5, 1)),
    (SUPP_2018, 20, golden.make_line("AL", "003", "02", "M", "08", "1", "6", "  ", "4",
                                     "Y14 ", "T406"), dt.datetime(2020, 5, 1)),
    (ALL_2019, 10, golden.make_line("WY", "045", "03", "M", "09", "4", "6", "  ", "5",
                                    "X44 ", "T404"), dt.datetime(2020, 9, 1)),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("late")), LATE)
    return MortalityInputs.from_dir(spark, folder)


def rows_of(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_yearly_append_equals_panel(spark, inputs, tmp_path):
    expected = panel.build_panel(inputs, spec.OPIOID_RATE)
    got = incremental.yearly_append(inputs, spec.OPIOID_RATE, str(tmp_path / "out"))
    assert got.columns == spec.OPIOID_RATE.columns
    assert rows_of(got, got.columns) == rows_of(expected, got.columns)
    # Rerunning replaces each year's output; nothing is added.
    again = incremental.yearly_append(inputs, spec.OPIOID_RATE, str(tmp_path / "out"))
    assert again.count() == expected.count()


def test_yearly_outputs_align_by_name(spark, inputs, tmp_path):
    root = str(tmp_path / "yearly")
    full = panel.build_panel(inputs, spec.OPIOID_RATE)
    cols = spec.OPIOID_RATE.columns
    # One year written with its columns reversed, another without the na column.
    pf.write_committed(full.where("year = 2017").select(*reversed(cols)), root, "panel_year=2017", "csv")
    pf.write_committed(full.where("year = 2018").drop("na"), root, "panel_year=2018", "csv")
    back = incremental.read_yearly(spark, root, [2017, 2018], spec.OPIOID_RATE)
    want = full.where("year in (2017, 2018)").withColumn(
        "na", F.when(F.col("year") == 2018, F.lit(0).cast("long")).otherwise(F.col("na")))
    assert rows_of(back, cols) == rows_of(want, cols)


def test_late_files_upsert_for_any_cutoff(spark, inputs, tmp_path):
    expected = rows_of(panel.build_panel(inputs, spec.OPIOID_RATE), spec.OPIOID_RATE.columns)
    cutoffs = [dt.datetime(2018, 12, 1), dt.datetime(2019, 12, 1), dt.datetime(2020, 6, 1)]
    for i, cutoff in enumerate(cutoffs):
        root = str(tmp_path / f"store{i}")
        got = incremental.upsert_late_files(inputs, spec.OPIOID_RATE, root, cutoff)
        assert rows_of(got, spec.OPIOID_RATE.columns) == expected, cutoff
        # Merging again finds no new file and changes nothing.
        again = incremental.upsert_files(inputs, spec.OPIOID_RATE, root)
        assert rows_of(again, spec.OPIOID_RATE.columns) == expected


def test_a_file_that_lands_in_two_parts_loses_nothing(spark, inputs, tmp_path):
    # Made-up records: the second one of the file lands after the cut-off.
    line = LATE[0][2]
    parts = [(SUPP_2018, 30 + k, line, dt.datetime(2020, 5 + k, 1)) for k in range(3)]
    both = inputs.with_death_lines(inputs.death_lines.union(
        spark.createDataFrame(parts, inputs.death_lines.schema)))
    got = incremental.upsert_late_files(both, spec.OPIOID_RATE, str(tmp_path / "parts"), dt.datetime(2020, 5, 15))
    expected = panel.build_panel(both, spec.OPIOID_RATE)
    assert rows_of(got, got.columns) == rows_of(expected, got.columns)


def test_resumable_build_after_stop(spark, inputs, tmp_path):
    root = str(tmp_path / "resume")
    expected = rows_of(panel.build_panel(inputs, spec.OPIOID_RATE), spec.OPIOID_RATE.columns)
    part = incremental.resumable_build(inputs, spec.OPIOID_RATE, root, stop_after=1)
    assert part.select("year").distinct().count() == 1
    done = incremental.resumable_build(inputs, spec.OPIOID_RATE, root)
    assert rows_of(done, spec.OPIOID_RATE.columns) == expected
    commits = spark.read.parquet(os.path.join(root, "_commits"))
    assert commits.count() == len(inputs.years)
    # A further run commits nothing new.
    incremental.resumable_build(inputs, spec.OPIOID_RATE, root)
    assert spark.read.parquet(os.path.join(root, "_commits")).count() == len(inputs.years)


def test_publishing_scans_the_records_once(spark, inputs, tmp_path):
    """Every read of the record table goes through this counter."""
    reads = spark.sparkContext.accumulator(0)
    lines = inputs.death_lines
    names = lines.select("file_name").distinct().count()

    def counted(frames):
        for frame in frames:
            reads.add(len(frame))
            yield frame

    watched = inputs.with_death_lines(lines.mapInPandas(counted, lines.schema))
    got = incremental.publish_panel(watched, spec.OPIOID_RATE, str(tmp_path / "published"))
    expected = panel.build_panel(inputs, spec.OPIOID_RATE)
    assert rows_of(got, got.columns) == rows_of(expected, got.columns)
    assert names and reads.value == lines.count()
    combined = pf.read_parts(spark, str(tmp_path / "published/combined"), ["combined"], "csv", got.columns)
    assert rows_of(combined, got.columns) == rows_of(expected, got.columns)
