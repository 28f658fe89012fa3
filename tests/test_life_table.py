"""Life expectancy against following people through the age bands year by year."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mortality_panel.plans import jobs, life_table
from mortality_panel.plans import panel as pn

WIDTHS = [1, 4] + [10] * 8


def expectancy(rates: list[float]) -> list[float | None]:
    """Integrate the share of people still alive, from the start of every band."""
    if not rates[-1]:
        return [None] * 11
    out = []
    for start in range(11):
        alive, lived = 1.0, 0.0
        for rate, width in zip(rates[start:-1], WIDTHS[start:], strict=True):
            after = alive * math.exp(-rate * width)
            lived += (alive - after) / rate if rate else alive * width
            alive = after
        out.append(lived + alive / rates[-1])
    return out


def test_years_left(spark):
    tables = [[0.006, 0.0003, 0.0001, 0.001, 0.0012, 0.002, 0.004, 0.009, 0.02, 0.05, 0.15],
              [0.0] * 10 + [0.25], [0.01] * 11, [0.01] * 10 + [0.0]]
    rows = spark.createDataFrame(list(enumerate(tables)), "id int, rates array<double>")
    got = {r.id: r.left for r in rows.select("id", life_table.years_left(F.col("rates")).alias("left")).collect()}
    assert got[2] == pytest.approx([100.0] * 11)  # a constant rate of 1% leaves 100 years at any age
    assert got[1] == pytest.approx([89, 88, 84, 74, 64, 54, 44, 34, 24, 14, 4])
    assert got[0] == pytest.approx(expectancy(tables[0]))
    assert got[3] is None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_table_follows_the_definition(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    inputs = jobs._inputs(spark, tables)
    names = {r.state_abbr: r.state_name for r in inputs.state_codes.collect()}
    states = {r.fips: r.state for r in inputs.counties.collect()}
    people: dict = defaultdict(dict)
    for r in spark.read.parquet(f"{tables}/county_age_population.parquet").collect():
        if r.poptot and r.year in inputs.years and r.fips in states and names.get(r.state_abbr) == states[r.fips]:
            people[r.fips, r.year][r.age_band] = r.poptot
    lines = pn.candidate_lines(inputs.death_lines).withColumn(
        "overdose", pn.co.underlying_match(inputs.codes("underlying")))
    deaths: dict = defaultdict(lambda: [0, 0, 0])
    for r in pn.co.screen_records(lines, inputs.state_codes, keep=("overdose",)).distinct().collect():
        if len(people.get((r.fips, r.year), ())) == 11 and 1 <= r.month <= 12 and 1 <= r.age <= 11:
            deaths[r.fips // 1000, r.year, r.age][0] += 1
            deaths[r.fips // 1000, r.year, r.age][1] += r.overdose
    for (fips, year), bands in people.items():
        for band, n in bands.items():
            if len(bands) == 11:
                deaths[fips // 1000, year, band][2] += n
    rows = jobs.cause_deleted_life_table(spark, tables).collect()
    got = {(r.state_fips, r.year, r.age_band): r for r in rows}
    assert len(rows) == len(got) and got.keys() == deaths.keys()
    lost = 0
    for state, year in {k[:2] for k in got}:
        bands = [deaths[state, year, b] for b in range(1, 12)]
        life = expectancy([d / n for d, _, n in bands])
        without = expectancy([(d - o) / n for d, o, n in bands])
        for b in range(1, 12):
            r = got[state, year, b]
            assert [r.deaths, r.overdose_deaths, r.people] == bands[b - 1]
            assert r.life_expectancy == (None if life[b - 1] is None else pytest.approx(life[b - 1]))
            assert r.without_overdoses == (None if without[b - 1] is None else pytest.approx(without[b - 1]))
            if None in (life[b - 1], without[b - 1]):
                assert r.years_lost is None
            else:
                assert r.years_lost >= 0
                lost += r.years_lost > 0
    assert lost or scale == "odd"
