"""The space-time scan against trying every window, and its significance on made-up outbreaks."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from mortality_panel.plans import clusters, jobs


def score(c: int, e: float, total: int) -> float:
    rest = (total - c) * math.log((total - c) / (total - e)) if total > c else 0.0
    return c * math.log(c / e) + rest if c > e else 0.0


def test_windows_do_not_cross_a_gap():
    months = np.array([0, 1, 2, 10, 11])
    deaths, expected = np.array([1, 2, 3, 4, 5]), np.full(5, 2.0)
    found = {(int(months[s]), n): (c, x) for n, starts, cs, _, xs in clusters.scan(deaths, expected, months, 20)
             for s, c, x in zip(starts, cs, xs, strict=True)}
    assert {k: int(c) for k, (c, _) in found.items()} == {
        (0, 1): 1, (1, 1): 2, (2, 1): 3, (10, 1): 4, (11, 1): 5, (0, 2): 3, (1, 2): 5, (10, 2): 9, (0, 3): 6}
    assert found[10, 2][1] == pytest.approx(score(9, 4.0, 20))
    assert found[0, 3][1] == 0


def test_best_windows_of_the_states(spark, data_root):
    tables = os.path.join(data_root, "odd")
    listed = {r.fips for r in jobs._inputs(spark, tables).counties.collect()}
    deaths = Counter((r.fips // 1000, r.year * 12 + r.month - 1) for r in jobs.valid_opioid_records(
        spark, tables).collect() if r.fips in listed and 1 <= r.month <= 12)
    years = sorted(r.year for r in jobs.input_file_years(spark, tables).select("year").distinct().collect())
    months = [12 * y + m for y in years for m in range(12)]
    total, nation, states = sum(deaths.values()), Counter(), Counter()
    for (state, month), n in deaths.items():
        nation[month] += n
        states[state] += n
    got = {r.state_fips: r for r in jobs.emerging_cluster_scan(spark, tables).collect()}
    assert got.keys() == states.keys()
    for state, own in states.items():
        best = (-1.0,)
        for first in months:
            for last in range(first, first + 12):
                if last not in months:
                    break
                window = range(first, last + 1)
                c, e = sum(deaths[state, m] for m in window), own * sum(nation[m] for m in window) / total
                if (x := score(c, e, total)) > best[0] + 1e-9:
                    best = (x, first, last, c, e)
        r = got[state]
        assert (r.first_month, r.last_month, r.deaths) == (
            *(m // 12 * 100 + m % 12 + 1 for m in best[1:3]), best[3])
        assert (r.score, r.expected) == (pytest.approx(best[0]), pytest.approx(best[4]))
        assert 0 < r.p_value <= 1
    by_score = sorted(got.values(), key=lambda r: r.score)
    assert [r.p_value for r in by_score] == sorted((r.p_value for r in by_score), reverse=True)
