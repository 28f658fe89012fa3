"""Months in which a county's death rate moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortality_panel.operators.population import attach_population
from mortality_panel.plans import analysis as an
from mortality_panel.plans import panel as pn
from mortality_panel.session import ship_package
from mortality_panel.sources.tables import MortalityInputs

# What a cut must gain in log-likelihood, so that chance alone makes few of them.
CUT_COST = 8.0
_EQUAL = 1e-9
PER_100K_YEARS = 1_200_000.0  # months to years, and per 100,000 people
RUNS = T.ArrayType(T.StructType().add("first_month", T.IntegerType()).add("last_month", T.IntegerType())
                   .add("deaths", T.LongType()).add("exposure", T.LongType()))


def best_runs(deaths: np.ndarray, exposure: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs of constant rate (first, end) with the largest likelihood.

    The best division of the first months is kept for every month, so the next ones only
    choose their last cut. Of equal divisions the one with the earliest last cut counts.
    """
    d, w = np.r_[0, np.cumsum(deaths)], np.r_[0, np.cumsum(exposure)]
    best, last = np.zeros(len(d)), np.zeros(len(d), np.int64)
    for end in range(1, len(d)):
        run = (d[end] - d[:end]).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(run > 0, run * np.log(run / (w[end] - w[:end])), 0.0)
        total = best[:end] + score - CUT_COST * (np.arange(end) > 0)
        last[end] = np.flatnonzero(total >= total.max() - _EQUAL)[0]
        best[end] = total[last[end]]
    runs, end = [], len(d) - 1
    while end > 0:
        runs.append((int(last[end]), end))
        end = last[end]
    return runs[::-1]


@F.pandas_udf(RUNS)
def _county_runs(history: pd.Series) -> pd.Series:
    """Runs of a county's months, given as arrays of (month, deaths, population)."""
    out = []
    for months in history:
        at, deaths, people = np.array([list(m) for m in months], np.int64).T
        out.append([{"first_month": int(at[a]), "last_month": int(at[b - 1]), "deaths": int(deaths[a:b].sum()),
                     "exposure": int(people[a:b].sum())} for a, b in best_runs(deaths, people)])
    return pd.Series(out)


def county_change_points(inputs: MortalityInputs) -> DataFrame:
    """Runs of months with one opioid death rate per county; each new run is a change.

    Months without population are left out and the gap is closed. A county has at most one
    row per month of the input years, so its history is a short array.
    """
    counts = an.grid_opioid_counts(inputs)
    ship_package(counts.sparkSession)
    known = attach_population(counts.join(pn.counties(inputs).select("fips", "state"), "fips"),
                              inputs.population, inputs.state_codes).where(F.col("poptot") > 0)
    month = F.array((F.col("year") * 100 + F.col("month")).cast("long"), an.TOTAL, "poptot")
    return known.groupBy("fips").agg(F.array_sort(F.collect_list(month)).alias("history")) \
        .select("fips", F.posexplode(_county_runs("history")).alias("at", "run")) \
        .select("fips", (F.col("at") + 1).alias("run"), "run.first_month", "run.last_month", "run.deaths",
                (PER_100K_YEARS * F.col("run.deaths") / F.col("run.exposure")).alias("yearly_rate"))
