"""Find reports of the same event among many, by match weights learned from the data.

Pairs are formed inside blocks of reports that agree on a key. Each pair has a pattern:
one level of agreement per compared field, 0 for equal. How often unrelated reports show
each level is counted; how often two reports of one event do, and how many pairs are
such, is estimated by expectation-maximisation over the few different patterns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A larger block is split by finer keys.
MOST_REPORTS = 50
_ROUNDS = 200
# Share of matches assumed for a level that two reports of one event hardly ever show.
RARE = 0.001


def block_pairs(reports: DataFrame, key: Column, finer_keys: Column, source: str) -> DataFrame:
    """Pairs (one, other) of reports from different sources that share a key.

    Blocks of more than ``MOST_REPORTS`` are split by ``finer_keys``, an array. Reports
    that even share a finer key with more than that are not paired: as a report has one
    counterpart at most, no two of n reports that look the same are one event with a
    chance above 1 / (n - 1). So a pair of blocks never grows with the square of its size.
    """
    report = F.struct(*reports.columns).alias("report")
    keyed = reports.select(key.alias("key"), finer_keys.alias("finer"), report)
    size = F.count(F.lit(1)).alias("size")
    sizes = keyed.groupBy("key").agg(size).where("size > 1")
    sized = keyed.join(sizes, "key")
    small = sized.where(F.col("size") <= MOST_REPORTS).select("key", "report")
    split = sized.where(F.col("size") > MOST_REPORTS) \
        .select(F.explode("finer").alias("finer"), "key", "report") \
        .select(F.xxhash64("key", "finer").alias("key"), "report")
    fit = split.groupBy("key").agg(size).where(F.col("size").between(2, MOST_REPORTS))
    blocks = small.union(split.join(fit, "key").select("key", "report"))
    one, other = (blocks.select("key", F.col("report").alias(side)) for side in ("one", "other"))
    return one.join(other, "key").where(F.col(f"one.{source}") < F.col(f"other.{source}")) \
        .select("one", "other").distinct()


def unrelated_pairs(reports: DataFrame, identity: Sequence[str]) -> DataFrame:
    """About a third as many random pairs as there are reports, without comparing their contents."""
    n = max(1, reports.count() // 2)
    report = F.struct(F.xxhash64(F.lit("order"), *identity).alias("order"),
                      F.struct(*reports.columns).alias("report"))
    return reports.groupBy(F.pmod(F.xxhash64(*identity), F.lit(n)).alias("bucket")) \
        .agg(F.min(report).alias("low"), F.max(report).alias("high")) \
        .where("low.order != high.order") \
        .select(F.col("low.report").alias("one"), F.col("high.report").alias("other"))


def level_shares(pairs: DataFrame, levels: Mapping[str, tuple[Column, int]]) -> dict[str, list[float]]:
    """Per field the share of pairs at each level; half a pair is added to every level."""
    counted = pairs.agg(F.count(F.lit(1)).alias("pairs"), *[
        F.count_if(level == k).alias(f"{name}_{k}") for name, (level, n) in levels.items() for k in range(n)]).first()
    return {name: [(counted[f"{name}_{k}"] + 0.5) / (counted["pairs"] + n / 2) for k in range(n)]
            for name, (_, n) in levels.items()}


def match_chances(patterns: Mapping[tuple[int, ...], int],
                  unrelated: Sequence[Sequence[float]]) -> dict[tuple[int, ...], float]:
    """Per pattern the chance that its pairs are one event (Fellegi and Sunter's model).

    ``unrelated`` gives the shares of levels among unrelated reports and stays fixed. Levels
    from 2 on are for differences that reports of one event hardly ever have.
    """
    share = 0.5
    match = [[0.9] + [0.1] + [RARE] * (len(u) - 2) for u in unrelated]
    total = sum(patterns.values())
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(_ROUNDS):
        for pattern in patterns:
            same = share * prod(m[k] for m, k in zip(match, pattern, strict=True))
            apart = (1 - share) * prod(u[k] for u, k in zip(unrelated, pattern, strict=True))
            chance[pattern] = same / (same + apart)
        found = sum(n * chance[p] for p, n in patterns.items())
        share = min(max(found / total, RARE), 1 - RARE) if total else share
        for field, levels in enumerate(match):
            differ = sum(n * chance[p] for p, n in patterns.items() if p[field] == 1)
            either = sum(n * chance[p] for p, n in patterns.items() if p[field] <= 1)
            levels[1] = min(max((differ + 0.5) / (either + 1), RARE), 1 - RARE)
            levels[0] = 1 - levels[1]
    return chance
