"""Expected final counts against a reporting triangle worked out by hand and in Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

import golden
import oracle
from mortality_panel.plans import jobs, nowcast
from mortality_panel.sources.tables import MortalityInputs


def landed_lines(deaths: dict[tuple[int, int], int]) -> list[tuple]:
    """Made-up records of January deaths in County A: {(year of death, landing year): number}."""
    line = golden.make_line("AL", "001", "01", "M", "05", "1", "6", "  ", "3", "X42 ", "T401")
    return [(f"MULT{year}US.Supp{landed}.txt", k, line, dt.datetime(landed, 12, 31, 23, 0))
            for (year, landed), n in deaths.items() for k in range(n)]


def inputs_of(spark, tmp_path, lines) -> MortalityInputs:
    inputs = MortalityInputs.from_dir(spark, golden.write_tables(spark, str(tmp_path)))
    return inputs.with_death_lines(spark.createDataFrame(
        lines, "file_name string, line_no bigint, line string, file_modified timestamp"))


def january(frame) -> dict[int, tuple[int, float]]:
    return {r.year: (r.reported, r.expected_final) for r in frame.collect()
            if r.state_fips == 1 and r.month == 1}


def test_late_years_grow_as_earlier_ones_did(spark, tmp_path):
    # 2015 grew from 4 to 6 to 9, 2016 from 6 to 9; so 2017 still lacks both steps.
    lines = landed_lines({(2015, 2016): 4, (2015, 2017): 2, (2015, 2018): 3,
                          (2016, 2017): 6, (2016, 2018): 3, (2017, 2018): 10, (2017, 2019): 50})
    inputs = inputs_of(spark, tmp_path, lines + lines[:5])
    got = nowcast.nowcast_deaths(inputs)
    assert january(got) == {2015: (9, 9.0), 2016: (9, pytest.approx(13.5)), 2017: (10, pytest.approx(22.5))}
    assert got.count() == 2 * 3 * 12
    later = january(nowcast.nowcast_deaths(inputs, as_of=2017))
    assert later == {2015: (6, 6.0), 2016: (6, pytest.approx(9.0)), 2017: (0, 0.0)}


def test_steps_without_deaths_change_nothing(spark, tmp_path):
    got = nowcast.nowcast_deaths(inputs_of(spark, tmp_path, landed_lines({(2015, 2017): 3, (2016, 2017): 5})))
    assert january(got) == {2015: (3, 3.0), 2016: (5, 5.0)}


def test_equals_the_reference_query(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.nowcast_recent_deaths(spark, tables).collect()}
    sql = oracle.oracle_queries()["nowcast_recent_deaths"]
    want = {r[:3]: r[3:] for r in oracle.connect(tables).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for key, (reported, final) in want.items():
        assert got[key] == (reported, pytest.approx(final, rel=1e-12))
    growth = Counter(k[1] for k, (r, f) in got.items() if f > r)
    assert growth and min(k[1] for k in got) not in growth
