"""Cross-tables from stored labels against counting the records one by one."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

from mortality_panel.plans import jobs, label_store
from mortality_panel.session import new_work_dir

RACES = {1: "white", 2: "black", 4: "asian"}


def test_every_cross_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    listed = {r.fips for r in jobs._inputs(spark, tables).counties.collect()}
    age_names = {(r.file_name, r.line_no): r.age_group for r in jobs.age_labels(spark, tables).collect()}
    expected: Counter = Counter()
    for r in jobs.valid_opioid_records(spark, tables).collect():
        if r.fips in listed and 1 <= r.month <= 12:
            labels = (r.fips // 1000, r.year, "hispanic" if r.hispanic <= 5 else RACES.get(r.race, "other"),
                      {"M": "male", "F": "female"}.get(r.sex, "na"),
                      age_names.get((r.file_name, r.line_no)) or "none")
            for shown in product((True, False), repeat=5):
                expected[tuple(x if s else None for x, s in zip(labels, shown, strict=True))] += 1
    rows = [tuple(r) for r in jobs.record_bitmap_counts(spark, tables).collect()]
    assert len(rows) == len(expected)
    assert {r[:5]: r[5] for r in rows} == expected
    store = label_store.store_labels(jobs._inputs(spark, tables), new_work_dir(spark, "labels"))
    by_year = {(None, r.year, None, None, None): r.deaths for r in label_store.cross_table(store, "year").collect()}
    assert by_year and by_year.items() <= expected.items()
