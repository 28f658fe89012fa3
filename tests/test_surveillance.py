"""Surveillance reports against plain statements of their definitions."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from mortality_panel.functions import intervals
from mortality_panel.plans import analysis as an
from mortality_panel.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def annual(spark, tables):
    return {(r.fips, r.year): r for r in jobs.annual_county_death_rate(spark, tables).collect()}


def poisson_at_most(k: int, mean: float) -> float:
    return sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(k + 1))


def test_poisson_limits_leave_equal_tails():
    assert intervals.poisson_mean_limits(0) == pytest.approx((0, 3.688879), abs=1e-6)
    assert intervals.poisson_mean_limits(1) == pytest.approx((0.025318, 5.571643), abs=1e-6)
    for deaths in (2, 3, 9, 10, 57, 400, 3000):
        low, high = intervals.poisson_mean_limits(deaths)
        assert 1 - poisson_at_most(deaths - 1, low) == pytest.approx(0.025, rel=1e-7)
        assert poisson_at_most(deaths, high) == pytest.approx(0.025, rel=1e-7)


def test_binomial_tail_equals_the_sum_of_its_terms():
    p = Fraction(1, 13)
    for n in (1, 2, 13, 40, 300):
        for k in range(0, n + 1, max(1, n // 20)):
            want = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1))
            assert intervals.binomial_tail(k, n, p) == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_growth_finds_a_known_ratio_and_refuses_one_sided_histories(spark):
    rows = [(1, [[2005 + k, 1000, 100 * 2 ** k] for k in range(4)]),
            (2, [[2005, 1000, 0], [2006, 1000, 5]]), (3, [[2005, 1000, 5]]), (4, []),
            (5, [[2006, 500, 3], [2005, 1000, 6]])]
    df = spark.createDataFrame(rows, "id int, history array<array<long>>")
    got = {r.id: r.fit for r in df.select("id", intervals.growth("history").alias("fit")).collect()}
    assert got[1].yearly_ratio == pytest.approx(2)
    assert got[5].yearly_ratio == pytest.approx(1)
    assert got[5].std_error == pytest.approx((1 / 3 + 1 / 6) ** 0.5)
    assert [got[k].yearly_ratio for k in (2, 3, 4)] == [None] * 3


def test_smoothed_rates_follow_the_formula(spark, tables, annual):
    got = jobs.smoothed_county_rates(spark, tables).collect()
    assert len(got) == len(annual)
    years = defaultdict(list)
    for r in annual.values():
        if r.poptot > 0:
            years[r.year].append(r)
    moments = {}
    for year, rated in years.items():
        people = sum(c.poptot for c in rated)
        m = sum(c.opioid_death for c in rated) / people
        moments[year] = m, (sum(c.poptot * (c.death_rate - m) ** 2 for c in rated) - m * len(rated)) / people
    for r in got:
        if not r.poptot:
            assert r.weight is None and r.smoothed_rate is None
            continue
        m, v = moments[r.year]
        weight = v / (v + m / r.poptot) if v > 0 else 0
        assert r.weight == pytest.approx(weight, rel=1e-6)
        assert r.smoothed_rate == pytest.approx(weight * r.death_rate + (1 - weight) * m, rel=1e-6)


def test_alerts_follow_the_definition(spark, tables):
    grid = defaultdict(dict)
    for r in an.grid_opioid_counts(jobs._inputs(spark, tables)).collect():
        grid[r.fips][r.year * 12 + r.month] = r.opioid_death
    months = defaultdict(list)
    for r in jobs.death_spike_alerts(spark, tables).collect():
        t = r.year * 12 + r.month
        assert r.prior_12 == sum(grid[r.fips][t - k] for k in range(1, 13))
        assert r.p_value == intervals.binomial_tail(r.opioid_death, r.opioid_death + r.prior_12, 1 / 13)
        months[t].append(r)
    first = min(t for county in grid.values() for t in county)
    assert min(months) == first + 12 and all(len(m) == len(grid) for m in months.values())
    for rows in months.values():
        ordered = sorted(r.p_value for r in rows)
        passed = [p for k, p in enumerate(ordered, 1) if p <= 0.05 * k / len(ordered)]
        assert all(r.alert == (bool(passed) and r.p_value <= passed[-1]) for r in rows)


def test_age_adjusted_rates_follow_the_formula(spark, tables, annual):
    inputs = jobs._inputs(spark, tables)
    names = {r.state_abbr: r.state_name for r in inputs.state_codes.collect()}
    states = {r.fips: r.state for r in inputs.counties.collect()}
    people = {(r.fips, r.year, r.age_band): r.poptot for r in
              spark.read.parquet(f"{tables}/county_age_population.parquet").collect()
              if names.get(r.state_abbr) == states.get(r.fips, "")}
    standard = {r.age_band: r.stdpop for r in
                spark.read.parquet(f"{tables}/standard_population.parquet").collect()}
    deaths = defaultdict(int)
    for r in jobs.valid_opioid_records(spark, tables).where("month between 1 and 12").collect():
        deaths[r.fips, r.year, r.age if 1 <= r.age <= 11 else 0] += 1
    got = jobs.age_adjusted_rate(spark, tables).collect()
    assert {(r.fips, r.year): r.opioid_death for r in got} == {k: r.opioid_death for k, r in annual.items()}
    for r in got:
        assert r.age_unknown == deaths[r.fips, r.year, 0]
        bands = [(deaths[r.fips, r.year, b], people.get((r.fips, r.year, b)), s) for b, s in standard.items()]
        if any(p is None or (p == 0 and d) for d, p, _ in bands):
            assert r.age_adjusted_rate is None
        else:
            want = 100_000 * sum(d / p * s for d, p, s in bands if p) / sum(standard.values())
            assert r.age_adjusted_rate == pytest.approx(want)


def test_rates_with_limits_and_trends_cover_every_county(spark, tables, annual):
    left = dict(annual)
    for r in jobs.exact_poisson_rate_ci(spark, tables).collect():
        assert left.pop((r.fips, r.year)).opioid_death == r.opioid_death
        assert r.rate is None if r.poptot == 0 else r.rate_low <= r.rate < r.rate_high
    assert not left
    trends = jobs.county_rate_trend(spark, tables)
    assert trends.count() == jobs.panel_counties(spark, tables).count()
    assert trends.where("yearly_ratio is not null").count() > 0
