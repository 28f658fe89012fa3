"""Trend and season against series with known parts and lines fitted one by one."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mortality_panel.plans import jobs, seasons


def test_known_parts_are_found():
    months = np.arange(96)
    season = np.tile([5, 3, 0, -1, -4, -6, -5, -2, 1, 2, 3, 4.0], 8)
    trend, found = seasons.trend_and_season(10 + 0.5 * months + season)
    assert trend == pytest.approx(10 + 0.5 * months)
    assert found == pytest.approx(season)


@pytest.mark.parametrize("n, window, outside", [(8, 7, 1), (84, 23, 0), (84, 13, 0)])
def test_every_place_gets_its_own_line(n, window, outside):
    values = np.random.default_rng(n + window).poisson(20, n).astype(float)
    got = seasons.local_lines(n, window, outside) @ values
    for place, smoothed in zip(range(-outside, n + outside), got, strict=True):
        near = sorted(range(n), key=lambda k: (abs(k - place), k))[:window]
        reach = abs(near[-1] - place)
        weights = [(1 - (abs(k - place) / reach) ** 3) ** 3 for k in near]
        line = np.polyfit(near, values[near], 1, w=np.sqrt(weights))
        assert smoothed == pytest.approx(np.polyval(line, place))


def test_states_keep_every_month(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = jobs.seasonal_death_series(spark, tables).cache()
    grid = jobs.densified_opioid_totals(spark, tables).groupBy(
        F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"), "year", "month") \
        .agg(F.sum("opioid_death").alias("opioid_death"))
    assert got.select(grid.columns).exceptAll(grid).count() == grid.exceptAll(got.select(grid.columns)).count() == 0
    rows = got.where("state_fips = 1").orderBy("year", "month").collect()
    trend, season = seasons.trend_and_season(np.array([r.opioid_death for r in rows], float))
    assert [r.trend for r in rows] == pytest.approx(trend, abs=1e-6)
    assert [r.seasonal for r in rows] == pytest.approx(season, abs=1e-6)
    assert all(abs(r.opioid_death - r.trend - r.seasonal - r.remainder) < 2e-6 for r in rows)
    got.unpersist()
