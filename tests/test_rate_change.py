"""The two effects of a rate change against a plain calculation from the records."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from mortality_panel.plans import jobs

BANDS = range(1, 12)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_effects_follow_the_definition(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    inputs = jobs._inputs(spark, tables)
    names = {r.state_abbr: r.state_name for r in inputs.state_codes.collect()}
    states = {r.fips: r.state for r in inputs.counties.collect()}
    people: dict = defaultdict(dict)
    for r in spark.read.parquet(f"{tables}/county_age_population.parquet").collect():
        if r.poptot and r.year in inputs.years and r.fips in states and names.get(r.state_abbr) == states[r.fips]:
            people[r.fips, r.year][r.age_band] = r.poptot
    died: dict = defaultdict(int)
    for r in jobs.valid_opioid_records(spark, tables).collect():
        if 1 <= r.month <= 12:
            died[r.fips, r.year, r.age] += 1
    sums: dict = defaultdict(lambda: [[0] * 12 for _ in range(4)])
    for (fips, year), now in people.items():
        before = people.get((fips, year - 1), ())
        if len(now) == len(before) == 11:
            for b in BANDS:
                for k, n in enumerate((now[b], before[b], died[fips, year, b], died[fips, year - 1, b])):
                    sums[fips // 1000, year][k][b] += n
    rows = jobs.rate_change_decomposition(spark, tables).collect()
    assert len(rows) == len(sums)
    for r in rows:
        now, before, deaths, deaths_before = sums[r.state_fips, r.year]
        share = [(now[b] / sum(now), before[b] / sum(before)) for b in BANDS]
        rate = [(1e5 * deaths[b] / now[b], 1e5 * deaths_before[b] / before[b]) for b in BANDS]
        assert r.rate == pytest.approx(1e5 * sum(deaths[1:]) / sum(now))
        assert r.rate_before == pytest.approx(1e5 * sum(deaths_before[1:]) / sum(before))
        assert r.ageing_effect == pytest.approx(
            sum((s - s0) * (m + m0) / 2 for (s, s0), (m, m0) in zip(share, rate, strict=True)), abs=1e-12)
        assert r.ageing_effect + r.risk_effect == pytest.approx(r.rate - r.rate_before, abs=1e-12)
