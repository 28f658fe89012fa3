"""Files in, one spreadsheet file out; and the versions that landing files make."""

from __future__ import annotations

import datetime as dt
import os

import golden
from mortality_panel.plans import history, jobs, panel, spec
from mortality_panel.sources import lookups
from mortality_panel.sources.tables import MortalityInputs

LATE = [("MULT2018US.Supp01.txt", 10, golden.make_line(
    "AL", "001", "01", "F", "07", "2", "7", "12", " ", "X42 ", "T401"), dt.datetime(2020, 5, 1))]


def write_csv(path, *rows):
    path.write_bytes(b"\xef\xbb\xbf" + "\r\n".join(rows).encode())
    return str(path)


def test_lookup_files_keep_their_values(spark, tmp_path):
    states = lookups.read_states_csv(spark, write_csv(
        tmp_path / "s.csv", "state_name,state_fips,state_abbr", ' Ñandú ,1,AL', '"a ""b"", c",2,'))
    assert [tuple(r) for r in states.collect()] == [(" Ñandú ", 1, "AL"), ('a "b", c', 2, None)]
    counties = lookups.read_counties_csv(spark, write_csv(
        tmp_path / "c.csv", "fips,county,state", "1001,,Alabama", '1003,"",Alabama'))
    assert [tuple(r) for r in counties.collect()] == [(1001, None, "Alabama"), (1003, "", "Alabama")]
    people = lookups.read_population_csv(spark, write_csv(
        tmp_path / "p.csv", "state_abbr,fips,year,poptot", "AL,1001,2018,50000", "AL,1003,2018,"))
    assert [tuple(r) for r in people.collect()] == [("AL", 1001, 2018, 50000), ("AL", 1003, 2018, None)]
    codes = lookups.read_code_set_csv(spark, write_csv(tmp_path / "i.csv", "icdcode", "T401", "T402 "), "opioid")
    assert [r.icdcode for r in codes.collect()] == ["T401", "T402 "]


def test_files_become_one_spreadsheet_file(spark, tmp_path):
    (tmp_path / "records").mkdir()
    golden.write_text_files(str(tmp_path / "records"))
    # A county name made up to need quotes.
    names = {1001: '"A ""x"", y"', 1003: '""'}
    write_csv(tmp_path / "county_codes.csv", "fips,county,state",
              *[f"{f},{names.get(f, c)},{s}" for f, c, s in golden.COUNTIES])
    write_csv(tmp_path / "state_codes.csv", "state_name,state_fips,state_abbr",
              *[",".join(map(str, s)) for s in golden.STATES])
    write_csv(tmp_path / "icd_code_sets.csv", "code_set,icdcode,description",
              *[f"underlying,{c},x" for c in golden.UNDERLYING], *[f"opioid,{c},x" for c in golden.OPIOID])
    rows = jobs.published_panel_file(spark, str(tmp_path / "records"), str(tmp_path)) \
        .orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(1, 2 + 3 * 2 * 12))
    assert rows[0].text == "\ufeff" + ",".join(spec.OPIOID_COUNTY_MONTH.columns)
    assert rows[1].text.startswith('1001,"A ""x"", y",Alabama,2017,1,')
    assert rows[25].text.startswith('1003,"",Alabama,2017,1,')


def test_versions_follow_the_landings(spark, tmp_path):
    inputs = MortalityInputs.from_dir(spark, golden.write_tables(spark, str(tmp_path), LATE))
    got = history.panel_versions(inputs)
    landed, late = golden.LANDED[golden.ALL_2018], dt.datetime(2020, 5, 1)
    first, second = got.where("fips = 1001 and year = 2018 and month = 1").orderBy("version").collect()
    assert tuple(first)[3:6] == (1, landed, late)
    assert tuple(second)[3:] == (2, late, None, first.opioid_death + 1)
    latest = {tuple(r) for r in got.where("valid_to is null")
              .select("fips", "year", "month", "opioid_death").collect()}
    now = panel.build_panel(inputs, spec.OPIOID_COUNTY_MONTH)
    assert latest == {tuple(r) for r in now.select("fips", "year", "month", "opioid_death").collect()}


def test_stored_jobs_find_their_store_again(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"), LATE)
    store = jobs._store(spark, tables, "resumable")
    expected = jobs.resumable_panel_build(spark, tables).count()
    commits = spark.read.parquet(os.path.join(store, "_commits")).count()
    assert jobs.resumable_panel_build(spark, tables).count() == expected
    assert spark.read.parquet(os.path.join(store, "_commits")).count() == commits == 2
    merged = jobs.late_file_upsert(spark, tables)
    assert jobs.late_file_upsert(spark, tables).inputFiles() == merged.inputFiles()
    spark.createDataFrame([("AL", 1003, 2017, 9)], "state_abbr string, fips int, year int, poptot bigint") \
        .write.mode("append").parquet(os.path.join(tables, "county_population.parquet"))
    assert jobs._store(spark, tables, "resumable") != store
