"""Every job with a reference query returns exactly the reference rows.

The ``odd`` tables carry nulls, repeated rows and repeated keys; ``sf0.001``
is a clean small scale.
"""

from __future__ import annotations

import os

import pytest

import oracle
from mortality_panel.plans import jobs
from mortality_panel.plans.oracle import oracle_queries

# Jobs that rebuild the same panel through storage are tested on small built
# tables in test_incremental.py; comparing them here would repeat that work.
SLOW = {"yearly_panel_append", "late_file_upsert", "resumable_panel_build"}
# Compared within rounding in test_nowcast.py: its products depend on their order.
ROUNDED = {"nowcast_recent_deaths"}
NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n) and n not in SLOW | ROUNDED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, data_root, tmp_path, name):
    tables = os.path.join(data_root, "odd")
    oracle.compare(getattr(jobs, name)(spark, tables), tables, name, str(tmp_path))


def test_sorted_panel_is_in_key_order(spark, data_root):
    df = jobs.county_month_totals_sorted(spark, os.path.join(data_root, "sf0.001"))
    keys = [(r.fips, r.year, r.month) for r in df.select("fips", "year", "month").collect()]
    assert keys == sorted(keys)
    assert len(keys) == len(set(keys))
