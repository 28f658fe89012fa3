"""Published totals against everything that a reader could work out from them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from mortality_panel.plans import disclosure, jobs


def possible(cells: dict[tuple, int | None], asked: tuple, value: int, most: int) -> bool:
    """Some whole, not negative counts agree with the published ones and give ``asked`` that value.

    Sets of possible sums are kept as the bits of an integer, up to ``most``.
    """
    every = (1 << most + 1) - 1

    def allowed(cell: tuple) -> int:
        published = value if cell == asked else cells[cell]
        if cell == asked and cells[cell] is not None:
            return 0
        return every if published is None else 1 << published

    def sums(parts: list[int]) -> int:
        total = 1
        for part in parts:
            added = 0
            for k in range(most + 1):
                if part >> k & 1:
                    added |= total << k
            total = added & every
        return total

    states = defaultdict(list)
    for level, code in cells:
        if level == "county":
            states[code // 1000].append(allowed((level, code)))
    totals = [sums(parts) & allowed(("state", code)) for code, parts in states.items()]
    return bool(sums(totals) & allowed(("nation", 0)))


def safe(cells: dict[tuple, int | None], small: list[tuple], most: int) -> bool:
    return all(possible(cells, cell, v, most) for cell in small for v in (0, 10))


def test_no_small_count_can_be_worked_out_and_nothing_is_withheld_in_vain(spark):
    rng = np.random.default_rng(6)
    rows = []
    for year in range(400):  # every made-up year is a small country of its own
        for state in range(1, int(rng.integers(1, 5)) + 1):
            high = int(rng.choice([2, 6, 12, 25]))
            for county in range(1, int(rng.integers(1, 5)) + 1):
                rows.append((year, state * 1000 + county, int(rng.integers(0, high)) * int(rng.integers(0, 2))))
    counts = spark.createDataFrame(rows, "year int, fips int, deaths long")
    true: dict = defaultdict(lambda: defaultdict(int))
    for year, fips, n in rows:
        for cell in (("county", fips), ("state", fips // 1000), ("nation", 0)):
            true[year][cell] += n
    got: dict = defaultdict(dict)
    for r in disclosure.protected_totals(counts).collect():
        assert (r.level, r.code) not in got[r.year]
        got[r.year][r.level, r.code] = r.deaths
    for year, cells in got.items():
        want = true[year]
        assert cells.keys() == want.keys()
        assert all(n in (None, want[c]) for c, n in cells.items())
        small = [c for c, n in want.items() if 1 <= n <= 9]
        most = want["nation", 0] + 20
        assert all(cells[c] is None for c in small)
        assert safe(cells, small, most), (year, dict(want), cells)
        for cell in cells.keys() - set(small):
            if cells[cell] is None:
                assert not safe({**cells, cell: want[cell]}, small, most), (year, cell)


def test_report_covers_every_level(spark, data_root):
    rows = jobs.hierarchical_suppression(spark, os.path.join(data_root, "sf0.001")).collect()
    n = defaultdict(int)
    for r in rows:
        n[r.level, r.year] += 1
    years = {y for _, y in n}
    counties = jobs.panel_counties(spark, os.path.join(data_root, "sf0.001")).count()
    assert all(n["county", y] == counties and n["nation", y] == 1 for y in years)
    assert not any(r.deaths is not None and 1 <= r.deaths <= 9 for r in rows)
