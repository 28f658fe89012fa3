"""The counting stream equals the batch counts, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import golden
from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs
from mortality_panel.streaming import counts as sc

SCHEMA = "file_name string, line_no bigint, line string, file_modified timestamp"


def land(spark, rows, folder, name, when):
    """Land rows as one parquet file dated ``when`` (made-up landing time)."""
    staging = os.path.join(os.path.dirname(folder), "staging-" + name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(e.path for e in os.scandir(staging) if e.name.endswith(".parquet"))
    target = os.path.join(folder, name + ".parquet")
    os.replace(part, target)
    stamp = when.timestamp()
    os.utime(target, (stamp, stamp))


def test_stream_counts_equal_batch_counts(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inputs = MortalityInputs.from_dir(spark, tables)
    rows = golden.death_lines_rows()
    landing = str(tmp_path / "landing")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")

    first = [r for r in rows if r[0] == golden.ALL_2017]
    land(spark, first, landing, "a", dt.datetime(2018, 10, 1))
    q = sc.start_opioid_counts(spark, landing, inputs, ckpt, out)
    q.awaitTermination()

    # The 2018 file lands in two parts, the second repeating a line of the
    # first; the stream restarts from its checkpoint.
    later = [r for r in rows if r[0] != golden.ALL_2017]
    land(spark, later[:8], landing, "b", dt.datetime(2019, 10, 1))
    land(spark, later[7:], landing, "c", dt.datetime(2019, 10, 2))
    q = sc.start_opioid_counts(spark, landing, inputs, ckpt, out, files_per_batch=1)
    q.awaitTermination()

    got = sorted(tuple(r) for r in sc.read_counts(spark, out).collect())
    recs = co.on_spine(panel.counties(inputs), panel.valid_records(inputs, OPIOID))
    want = sorted(tuple(r) for r in recs.groupBy("fips", "year", "month")
                  .agg(F.count(F.lit(1)).alias("opioid_death")).collect())
    assert got == want
    assert got == [(1001, 2017, 6, 1), (1001, 2018, 1, 4), (56045, 2018, 12, 1)]


def test_old_file_that_lands_last_is_counted(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inputs = MortalityInputs.from_dir(spark, tables)
    landing, ckpt, out = (str(tmp_path / x) for x in ("landing", "ckpt", "out"))
    rows = golden.death_lines_rows()
    # Made-up landing times, sixteen years apart and in the wrong order.
    new = [(*r[:3], dt.datetime(2022, 1, 1)) for r in rows if r[0] != golden.ALL_2017]
    old = [(*r[:3], dt.datetime(2006, 1, 1)) for r in rows if r[0] == golden.ALL_2017]
    for name, part in (("new", new), ("old", old)):
        land(spark, part, landing, name, dt.datetime(2022, 1, 1))
        sc.start_opioid_counts(spark, landing, inputs, ckpt, out).awaitTermination()
    assert sorted(tuple(r) for r in sc.read_counts(spark, out).collect()) == [
        (1001, 2017, 6, 1), (1001, 2018, 1, 4), (56045, 2018, 12, 1)]
