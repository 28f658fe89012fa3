"""Changes of level against trying every division of a series."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from mortality_panel.plans import change_points, jobs


def tried(deaths: list[int], people: list[int]) -> list[tuple[int, int]]:
    n, found = len(deaths), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            runs = list(zip((0, *cuts), (*cuts, n), strict=True))
            score = -8 * k
            for a, b in runs:
                d = sum(deaths[a:b])
                score += d * math.log(d / sum(people[a:b])) if d else 0
            found.append((score, cuts[::-1], runs))
    top = max(f[0] for f in found)
    return min((f for f in found if f[0] >= top - 1e-9), key=lambda f: f[1])[2]


def test_best_division_of_short_series():
    rng = np.random.default_rng(12)
    cut = 0
    for _ in range(150):
        n = int(rng.integers(1, 9))
        deaths = rng.poisson(np.where(np.arange(n) < rng.integers(0, n + 1), 1, 25) * rng.integers(0, 2)).tolist()
        people = rng.integers(900, 1100, n).tolist() if rng.integers(0, 2) else [1000] * n
        runs = change_points.best_runs(np.array(deaths), np.array(people))
        assert runs == tried(deaths, people)
        assert runs == change_points.best_runs(np.array(deaths), 7 * np.array(people))
        cut += len(runs) > 1
    assert cut > 10


def test_runs_cover_the_months_with_population(spark, data_root):
    tables = os.path.join(data_root, "odd")
    months: dict = defaultdict(dict)
    for r in jobs.opioid_death_rate(spark, tables).where("poptot > 0").collect():
        months[r.fips][r.year * 100 + r.month] = (r.opioid_death, r.poptot)
    runs: dict = defaultdict(list)
    for r in jobs.county_change_points(spark, tables).orderBy("fips", "run").collect():
        runs[r.fips].append(r)
    assert runs.keys() == months.keys()
    for fips, found in runs.items():
        assert [r.run for r in found] == list(range(1, len(found) + 1))
        left = sorted(months[fips])
        for r in found:
            own = [m for m in left if m <= r.last_month]
            left = left[len(own):]
            assert (own[0], own[-1]) == (r.first_month, r.last_month)
            assert r.deaths == sum(months[fips][m][0] for m in own)
            assert r.yearly_rate == pytest.approx(1_200_000 * r.deaths / sum(months[fips][m][1] for m in own))
        assert not left
