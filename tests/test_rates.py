"""Rate intervals and small-cell suppression against plain-Python statements."""

from __future__ import annotations

import math
import os

import golden
import oracle
from pyspark.sql import functions as F

from mortality_panel.plans import analysis as an
from mortality_panel.plans import jobs
from mortality_panel.plans import spec as sp
from mortality_panel.sources.panel_files import panel_schema


def _poisson_cdf(k: int, mu: float) -> float:
    term = total = math.exp(-mu)
    for i in range(1, k + 1):
        term *= mu / i
        total += term
    return total


def _solve(f, lo: float, hi: float) -> float:
    """Root of a decreasing function on [lo, hi] by bisection."""
    for _ in range(200):
        mid = (lo + hi) / 2
        if f(mid) > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def exact_lower(n: int) -> float:
    """Exact (Garwood) lower 95% limit: P(X >= n | mu) = 0.025, 0 at n = 0."""
    if n == 0:
        return 0.0
    return _solve(lambda mu: 0.025 - (1 - _poisson_cdf(n - 1, mu)), 0, 4 * n + 10)


def exact_upper(n: int) -> float:
    """Exact (Garwood) upper 95% limit: P(X <= n | mu) = 0.025."""
    return _solve(lambda mu: _poisson_cdf(n, mu) - 0.025, 0, 4 * n + 20)


def test_byar_limits_track_exact_poisson_limits(spark):
    counts = list(range(0, 60)) + [100, 250]
    df = spark.createDataFrame([(n,) for n in counts], "deaths long")
    lower, upper = an.poisson_limits("deaths")
    got = {r.deaths: (r.lo, r.hi) for r in df.select("deaths", lower.alias("lo"), upper.alias("hi")).collect()}
    for n in counts:
        lo, hi = got[n]
        want_lo, want_hi = exact_lower(n), exact_upper(n)
        assert lo <= n <= hi
        if n == 0:
            assert lo == 0.0
        # Byar's approximation is within a few hundredths of a death for
        # small counts and within 1% once counts reach ten.
        tol_lo = 0.02 if n < 10 else 0.01 * want_lo
        tol_hi = 0.03 if n < 10 else 0.01 * want_hi
        assert abs(lo - want_lo) <= tol_lo, (n, lo, want_lo)
        assert abs(hi - want_hi) <= tol_hi, (n, hi, want_hi)


def test_rate_interval_holds_its_rate(spark, data_root):
    df = jobs.annual_county_rate_ci(spark, os.path.join(data_root, "sf0.001"))
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.unreliable == (r.opioid_death < 20)
        if r.poptot == 0:
            assert r.rate_per_100k is None and r.ci_lower is None and r.ci_upper is None
        else:
            assert r.ci_lower <= r.rate_per_100k <= r.ci_upper


def test_suppression_leaves_nothing_to_derive_small_counts_from(spark):
    spec = sp.OPIOID_RATE
    rows = [{"opioid_death": 20, "female": 17, "male": 3}, {"opioid_death": 40, "female": 25, "male": 15},
            {"opioid_death": 9, "male": 9}, {}]
    keys = (1001, "County A", "Alabama", 2018)
    data = [(*keys, m, 1001201800 + m, 1, "AL", 201800 + m, *[row.get(c, 0) for c in spec.count_columns],
             5000, row.get("opioid_death", 0) / 5000) for m, row in enumerate(rows, 1)]
    panel = spark.createDataFrame(data, panel_schema(spec.columns))
    out = an.suppress_small_cells(panel, spec)
    assert out.columns == spec.columns
    before, after = panel.orderBy("month").collect(), out.orderBy("month").collect()
    groups = [c for c in spec.count_columns if c != spec.total]
    # The male count would follow from the total and the female count.
    assert after[0].opioid_death == 20 and after[0].death_rate == 20 / 5000
    assert all(after[0][c] is None for c in groups)
    assert after[2].opioid_death is None and after[2].death_rate is None
    assert all(after[2][c] is None for c in groups)
    assert (after[1], after[3]) == (before[1], before[3])


def test_state_rate_leaves_out_deaths_of_counties_without_population(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path))
    got = {(r.state, r.year): r for r in jobs.state_year_death_rate(spark, tables).collect()}
    alabama = got["Alabama", 2018]
    assert (alabama.counties, alabama.counties_without_population, alabama.population) == (2, 1, 50000)
    county = {r.fips: r.opioid_death for r in jobs.annual_county_death_rate(spark, tables)
              .where("year = 2018").collect()}
    assert alabama.rate_per_100k == county[1001] * 100_000 / 50000
    assert got["Wyoming", 2018].rate_per_100k is None
    rates = {r.year: r for r in jobs.approx_county_rate_percentiles(spark, tables).collect()}
    assert sorted(rates) == [2017, 2018]


def test_state_rates_add_up_from_county_rates(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    oracle.compare(jobs.state_year_death_rate(spark, tables), tables, "state_year_death_rate",
                   str(tmp_path))
    counties = jobs.annual_county_death_rate(spark, tables).agg(F.sum("opioid_death")).first()[0]
    states = jobs.state_year_death_rate(spark, tables).agg(F.sum("opioid_death")).first()[0]
    assert counties == states
