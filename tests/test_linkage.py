"""Record linkage: pairs against comparing all reports, chances against known matches."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import golden
from mortality_panel.operators import linkage
from mortality_panel.plans import duplicates
from mortality_panel.sources.tables import MortalityInputs


@pytest.mark.parametrize("most", [2, 50])
def test_blocks_give_each_pair_once_and_large_ones_only_close_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(linkage, "MOST_REPORTS", most)
    rng = np.random.default_rng(8)
    rows = [(f"file {k % 3}", k, int(rng.integers(0, 6)), int(rng.integers(0, 9)), int(rng.integers(0, 9)))
            for k in range(40)]
    reports = spark.createDataFrame(rows, "source string, id int, place int, a int, b int")
    pairs = linkage.block_pairs(reports, F.xxhash64("place"), F.array(
        F.xxhash64(F.lit("a"), "a"), F.xxhash64(F.lit("b"), "b")), "source")
    got = sorted(tuple(sorted((r.one.id, r.other.id))) for r in pairs.collect())
    want = []
    for one, other in combinations(rows, 2):
        same = [r for r in rows if r[2] == one[2]]
        alike = [k for k in (3, 4) if one[k] == other[k] and sum(r[k] == one[k] for r in same) <= most]
        if one[0] != other[0] and one[2] == other[2] and (len(same) <= most or alike):
            want.append((one[1], other[1]))
    assert got == sorted(want)


def test_chances_separate_matches_from_strangers():
    rng = np.random.default_rng(9)
    unrelated = [[0.1, 0.9], [0.5, 0.5], [0.2, 0.8], [0.05, 0.15, 0.8]]
    matched = [[0.9, 0.1], [0.95, 0.05], [0.85, 0.15], [0.8, 0.2, 0.0]]
    patterns: dict = {}
    for shares, n, k in ((matched, 3000, 1), (unrelated, 30_000, 0)):
        for row in zip(*[rng.choice(len(p), n, p=p) for p in shares], strict=True):
            patterns.setdefault(tuple(map(int, row)), [0, 0])[k] += 1
    chances = linkage.match_chances({p: sum(n) for p, n in patterns.items()}, unrelated)
    found = sum(sum(n) * chances[p] for p, n in patterns.items())
    assert found == pytest.approx(3000, rel=0.05)
    for pattern, (strangers, pairs) in patterns.items():
        if strangers + pairs > 500:
            assert chances[pattern] == pytest.approx(pairs / (pairs + strangers), abs=0.05)
    assert linkage.match_chances({}, unrelated) == {}


def test_deaths_reported_twice_are_found(spark, tmp_path):
    """Made-up deaths of one county; some are in a second file with a difference."""
    def line(month="01", sex="M", age="05", race="1", hispanic="6", codes=("T401", "F112"), cause="X42 "):
        text = golden.make_line("AL", "001", month, sex, age, race, hispanic, "  ", "3", cause, "")
        return text[:340] + "".join(f"{c} " for c in codes).ljust(100) + text[440:]

    first, second = "MULT2018US.AllCnty.txt", "MULT2018US.Supp01.txt"
    rng = np.random.default_rng(10)
    people = [{"month": f"{rng.integers(1, 13):02d}", "sex": str(rng.choice(["M", "F"])),
               "age": f"{rng.integers(3, 11):02d}", "codes": (f"K{k:03d}", f"F{k:03d}")}
              for k in range(200)]
    rows = [(first, k, line(**p)) for k, p in enumerate(people)]
    again = {3: {"month": "00"}, 17: {"sex": "U"}, 40: {"race": "2"}, 41: {"codes": (people[41]["codes"][0], "I219")},
             99: {"hispanic": "1"}, 120: {}, 121: {"age": "12"}}
    rows += [(second, 1000 + k, line(**{**people[k], **change})) for k, change in again.items()]
    rows += [(second, 2000, line(codes=("K703", "T404"))), (first, 3, rows[3][2]),
             (first, 5000, line(**{**people[0], "cause": "I219"})), (second, 5000, line(**{**people[0], "cause": "I219"}))]
    inputs = MortalityInputs.from_dir(spark, golden.write_tables(spark, str(tmp_path))).with_death_lines(
        spark.createDataFrame([(*r, dt.datetime(2019, 1, 1)) for r in rows],
                              "file_name string, line_no bigint, line string, file_modified timestamp"))
    got = duplicates.probable_duplicates(inputs).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(first, k, second, 1000 + k) for k in sorted(again)]
    assert all(0.5 < r.probability <= 1 for r in got)
    assert duplicates.probable_duplicates(inputs.with_death_lines(inputs.death_lines.limit(0))).count() == 0
