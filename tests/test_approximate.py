"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from mortality_panel.plans import analysis, jobs
from mortality_panel.sources.tables import MortalityInputs


def test_rate_percentiles_are_rates_of_the_right_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r.year: r for r in jobs.approx_county_rate_percentiles(spark, tables).collect()}
    rated = analysis.annual_county_death_rate(MortalityInputs.from_dir(spark, tables)) \
        .where(F.col("death_rate").isNotNull())
    w = Window.partitionBy("year").orderBy("death_rate")
    ranked = rated.select("year", "death_rate", F.rank().over(w).alias("lo"),
                          F.count(F.lit(1)).over(w).alias("hi"),
                          F.count(F.lit(1)).over(Window.partitionBy("year")).alias("n"))
    by_year: dict[int, list] = {}
    for r in ranked.collect():
        by_year.setdefault(r.year, []).append(r)
    assert set(approx) == set(by_year)
    for year, rows in by_year.items():
        n = rows[0].n
        assert approx[year].counties == n
        for q, value in ((0.5, approx[year].p50), (0.9, approx[year].p90), (0.99, approx[year].p99)):
            hits = [r for r in rows if r.death_rate == value]
            assert hits, (year, q, value)
            # ranks of ties span lo..hi; one of them must be within 1% of q * n
            assert any(abs(k - q * n) <= 0.01 * n + 1
                       for r in hits for k in range(r.lo, r.hi + 1)), (year, q)


def test_counties_with_deaths_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {(r.year, r.month): r.counties
              for r in jobs.approx_counties_with_deaths(spark, tables).collect()}
    grid = analysis.densified_totals(MortalityInputs.from_dir(spark, tables))
    exact = {(r.year, r.month): r.n for r in grid.groupBy("year", "month").agg(
        F.count_distinct(F.when(F.col("opioid_death") > 0, F.col("fips"))).alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= round(0.05 * n), (key, approx[key], n)
