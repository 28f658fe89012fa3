"""States and periods with more deaths than chance explains, by a space-time scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.session import ship_package
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs

LONGEST = 12  # months
# Random maps that the scores are compared with: the error of a p-value is about 0.01 at most.
SIMULATIONS = 3999
_TOGETHER = 20  # random maps per task row
_EQUAL = 1e-9
CLUSTER = "state_fips int, first_month int, last_month int, deaths long, expected double, score double, " \
          "p_value double"


def scan(deaths: np.ndarray, expected: np.ndarray, months: np.ndarray, total: int
         ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Score all windows of 1 to ``LONGEST`` months, one length at a time.

    The last axis of ``deaths`` and ``expected`` is time; ``months`` numbers its months, so that
    windows over a gap are left out. Gives length, starts, deaths, expected deaths and scores.
    The score is the log-likelihood ratio of an excess inside the window, 0 where there is none.
    """
    def sums(x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros((*x.shape[:-1], 1), x.dtype), np.cumsum(x, axis=-1)], axis=-1)

    all_c, all_e = sums(deaths), sums(expected)
    for length in range(1, min(LONGEST, len(months)) + 1):
        starts = np.flatnonzero(months[length - 1:] - months[:len(months) - length + 1] == length - 1)
        c = all_c[..., starts + length] - all_c[..., starts]
        e = np.broadcast_to(all_e[..., starts + length] - all_e[..., starts], c.shape)
        score, more = np.zeros(c.shape), c > e
        inside, due = c[more].astype(float), e[more]
        outside = total - inside
        score[more] = inside * np.log(inside / due) + outside * np.log(
            np.where(outside > 0, outside, 1) / np.where(outside > 0, total - due, 1))
        yield length, starts, c, e, score


def emerging_clusters(inputs: MortalityInputs, simulations: int = SIMULATIONS) -> DataFrame:
    """The most unusual window of months of every state with opioid deaths.

    A state is expected to have its share of all deaths in every month. ``p_value`` is the
    part of random maps, with as many deaths dealt by these expectations, in which any window
    of any state scores as high. Only totals per state and per month reach the driver; the
    random maps have fixed seeds and are scanned in many tasks.
    """
    deaths = co.on_spine(pn.counties(inputs), pn.screened_cohort(inputs, OPIOID))
    spark = deaths.sparkSession
    ship_package(spark)
    counts = deaths.groupBy(F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"),
                            (F.col("year") * 12 + F.col("month") - 1).cast("int").alias("at")) \
        .agg(F.count(F.lit(1)).alias("deaths"))
    by_state = {r[0]: r[1] for r in counts.groupBy("state_fips").agg(F.sum("deaths")).collect()}
    by_month = {r[0]: r[1] for r in counts.groupBy("at").agg(F.sum("deaths")).collect()}
    total = sum(by_state.values())
    if not total:
        return spark.createDataFrame([], CLUSTER)
    months = np.array([y * 12 + m for y in sorted(inputs.years) for m in range(12)])
    monthly = np.array([by_month.get(m, 0) for m in months.tolist()], float)
    shares = np.array([by_state[s] for s in sorted(by_state)], float) / total

    def highest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expected = shares[:, None] * monthly
        chances = (expected / expected.sum()).ravel()
        for frame in frames:
            for first in frame["id"]:
                size = min(_TOGETHER, simulations - first)
                drawn = np.random.default_rng(int(first)).multinomial(total, chances, size) \
                    .reshape(size, *expected.shape)
                best = np.max([score.max(axis=(1, 2)) for *_, score in scan(drawn, expected, months, total)],
                              axis=0)
                yield pd.DataFrame({"score": best})

    tasks = spark.sparkContext.defaultParallelism
    by_chance = np.sort([r[0] for r in spark.range(0, simulations, _TOGETHER, tasks)
                        .mapInPandas(highest, "score double").collect()])

    def best_window(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(len(months), np.int64)
        seen[np.searchsorted(months, own["at"])] = own["deaths"]
        found = [(s, start, length, int(c), float(e)) for length, starts, cs, es, scores in scan(
            seen, monthly * by_state[int(key[0])] / total, months, total)
            for s, start, c, e in zip(scores.tolist(), starts.tolist(), cs, es, strict=True)]
        most = max(found)[0]
        score, start, length, c, e = min((f for f in found if f[0] >= most - _EQUAL), key=lambda f: f[1:3])
        reached = len(by_chance) - np.searchsorted(by_chance, score - _EQUAL)
        first, last = (int(months[k]) for k in (start, start + length - 1))
        return pd.DataFrame([(key[0], first // 12 * 100 + first % 12 + 1, last // 12 * 100 + last % 12 + 1,
                              c, e, score, (1 + reached) / (1 + simulations))],
                            columns=[f.split()[0] for f in CLUSTER.split(", ")])

    return counts.groupBy("state_fips").applyInPandas(best_window, CLUSTER)
