"""Settings and inputs that must stop a job, and clean inputs that must not."""

from __future__ import annotations

import pytest

import golden
from mortality_panel.operators.geography import unmatched_county_states
from mortality_panel.plans import checks, incremental, quality, spec
from mortality_panel.session import is_local, new_work_dir
from mortality_panel.sources.records import scan_record_files
from mortality_panel.sources.tables import MortalityInputs


def test_only_single_process_masters_are_local():
    assert [is_local(m) for m in ("local", "local[4]", "local[*]", "local-cluster[2,1,1024]", "yarn",
                                  "spark://host:7077")] == [True] * 3 + [False] * 3


def test_quarantine_without_rejected_lines_is_empty(spark):
    none = spark.createDataFrame([], "year int, line string, reason string")
    stored = quality.quarantine(none, new_work_dir(spark, "quarantine"))
    assert stored.count() == 0 and set(stored.columns) == {"year", "line", "reason"}


def test_carriage_return_stays_in_its_line(spark, tmp_path):
    (tmp_path / "MULT2017US.txt").write_bytes(b"one\rstill one\ntwo\r\n")
    got = sorted(r["line"] for r in scan_record_files(spark, str(tmp_path)).collect())
    assert got == ["one\rstill one", "two\r"]


def test_broken_law_stops_the_job(spark, tmp_path, monkeypatch):
    import golden
    from mortality_panel.sources.tables import MortalityInputs

    inputs = MortalityInputs.from_dir(spark, golden.write_tables(spark, str(tmp_path / "tables")))
    assert checks.check_panels(inputs).where("violations > 0").count() == 0
    whole = checks.pn.build_panels
    monkeypatch.setattr(checks.pn, "build_panels", lambda *a: {k: df.union(df) for k, df in whole(*a).items()})
    with pytest.raises(ValueError, match="unique_keys"):
        checks.check_panels(inputs)


def test_state_names_match_without_case_and_white_space(spark):
    counties = spark.createDataFrame([(1, "A", "\talabama \n"), (2, "B", "Alabama"), (3, "C", "Ala bama")],
                                     "fips int, county string, state string")
    states = spark.createDataFrame([("Alabama", 1, "AL")], "state_name string, state_fips int, state_abbr string")
    got = unmatched_county_states(counties, states).collect()
    assert sorted((r.fips, r.folded_match) for r in got) == [(1, "Alabama"), (3, None)]


def test_no_records_publish_an_empty_panel(spark, tmp_path):
    inputs = MortalityInputs.from_dir(spark, golden.write_tables(spark, str(tmp_path / "tables")))
    empty = inputs.with_death_lines(inputs.death_lines.limit(0))
    got = incremental.publish_panel(empty, spec.OPIOID_RATE, str(tmp_path / "panel"))
    assert got.columns == spec.OPIOID_RATE.columns and got.count() == 0
