"""Exact tail probabilities and fits that Spark's built-in functions lack.

Each takes pandas columns, so it runs in Arrow batches. They serve rows that are
already aggregated to counties and years or months, never death records.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMITS = T.StructType().add("low", T.DoubleType()).add("high", T.DoubleType())
GROWTH = T.StructType().add("yearly_ratio", T.DoubleType()).add("std_error", T.DoubleType())
# Probability left in each tail of a two-sided 95% interval.
TAIL = 0.025


def _series(first: float, step) -> float:
    """Sum of ``first`` and the terms after it, each ``step(k)`` times the one before."""
    total, term, k = first, first, 1
    while term > total * 1e-17:
        term *= step(k)
        total += term
        k += 1
    return total


@lru_cache(maxsize=100_000)
def poisson_mean_limits(deaths: int) -> tuple[float, float]:
    """The means with which ``deaths`` or more, and ``deaths`` or fewer, have probability 0.025.

    Newton's method on the logarithm of the tail, which is concave in the mean.
    """
    def log_term(mean: float) -> float:
        return deaths * log(mean) - mean - lgamma(deaths + 1)

    low = 0.0
    if deaths:
        low = deaths / (1 + 4 / deaths ** 0.5)
        for _ in range(100):
            tail = _series(1.0, lambda k: low / (deaths + k))
            step = (log_term(low) + log(tail) - log(TAIL)) * tail * low / deaths
            low, before = max(low - step, low / 10), low
            if abs(low - before) <= 1e-14 * low:
                break
    high = deaths + 2 * deaths ** 0.5 + 4
    for _ in range(100):
        tail = _series(1.0, lambda k: max(deaths - k + 1, 0) / high)
        step = (log_term(high) + log(tail) - log(TAIL)) * tail
        high, before = max(high + step, deaths + 0.5), high
        if abs(high - before) <= 1e-14 * high:
            break
    return low, high


@lru_cache(maxsize=100_000)
def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """Probability of at least ``successes`` in independent trials."""
    if successes <= 0:
        return 1.0
    odds = chance / (1 - chance)

    def term(k: int) -> float:
        return exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
                   + k * log(chance) + (trials - k) * log(1 - chance))

    if successes >= trials * chance:
        return min(1.0, _series(term(successes), lambda k: odds * (trials - successes - k + 1)
                                / (successes + k)))
    below = successes - 1
    return max(0.0, 1 - _series(term(below), lambda k: max(below - k + 1, 0)
                                / (odds * (trials - below + k))))


def poisson_growth(years: np.ndarray, population: np.ndarray,
                   deaths: np.ndarray) -> tuple[float | None, float | None]:
    """Yearly ratio of a Poisson death rate, and the standard error of its logarithm.

    Given their total, the deaths spread over the years in proportion to
    population x exp(b x year), so b is where the expected mean year of death
    equals the observed one. None where no finite b fits best.
    """
    total = deaths.sum()
    if len(years) < 2 or total == 0 or total in (deaths[years.argmin()], deaths[years.argmax()]):
        return None, None
    t = years - years.mean()
    observed = (deaths * t).sum() / total

    def spread(b: float) -> tuple[float, float]:
        weight = np.log(population) + b * t
        weight = np.exp(weight - weight.max())
        weight /= weight.sum()
        mean = (weight * t).sum()
        return mean, (weight * (t - mean) ** 2).sum()

    # exp(64) exceeds any ratio of deaths or populations, so b lies between.
    low, high = -64.0, 64.0
    for _ in range(70):
        b = (low + high) / 2
        low, high = (b, high) if spread(b)[0] < observed else (low, b)
    return exp(b), float((total * spread(b)[1]) ** -0.5)


@F.pandas_udf(LIMITS)
def poisson_limits(deaths: pd.Series) -> pd.DataFrame:
    """Exact 95% limits of the Poisson mean behind each count."""
    return pd.DataFrame([poisson_mean_limits(int(d)) for d in deaths], columns=["low", "high"])


@F.pandas_udf(T.DoubleType())
def share_at_least(successes: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    """Probability of at least so many successes in so many trials."""
    return pd.Series([binomial_tail(int(k), int(n), float(p))
                      for k, n, p in zip(successes, trials, chance, strict=True)], dtype="float64")


@F.pandas_udf(GROWTH)
def growth(history: pd.Series) -> pd.DataFrame:
    """Fit :func:`poisson_growth` to arrays of (year, population, deaths)."""
    rows = [poisson_growth(*np.array([list(y) for y in h], float).reshape(-1, 3).T) for h in history]
    return pd.DataFrame(rows, columns=["yearly_ratio", "std_error"], dtype="float64")
