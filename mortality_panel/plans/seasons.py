"""Trend and season of each state's monthly deaths, by repeated local regression (STL)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortality_panel.plans import analysis as an
from mortality_panel.session import ship_package
from mortality_panel.sources.tables import MortalityInputs

PERIOD = 12
SEASONAL_WINDOW, TREND_WINDOW, LOW_PASS_WINDOW = 7, 23, 13
PASSES = 2
LEAST_YEARS = SEASONAL_WINDOW  # each calendar month needs as many values as its window takes
DECIMALS = 6
PARTS = T.ArrayType(T.StructType().add("trend", T.DoubleType()).add("seasonal", T.DoubleType()))


def local_lines(n: int, window: int, outside: int = 0) -> np.ndarray:
    """The matrix that smooths ``n`` equally spaced values by local straight lines.

    Each line is fitted to the ``window`` nearest values, with tricube weights that reach zero
    at the farthest of them. ``outside`` adds as many places before the first and after the last.
    """
    at, places = np.arange(n), np.arange(-outside, n + outside)
    distance = np.abs(places[:, None] - at)
    reach = np.sort(distance, axis=1)[:, window - 1:window]
    weights = np.clip(1 - (distance / reach) ** 3, 0, None) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    off = at - (weights @ at)[:, None]
    spread = (weights * off ** 2).sum(axis=1, keepdims=True)
    return weights * (1 + (places - weights @ at)[:, None] * off / spread)


def moving_mean(values: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(values, np.full(width, 1 / width), "valid")


def trend_and_season(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split whole years of monthly values into a trend and a season that may change slowly."""
    n = len(values)
    by_month = local_lines(n // PERIOD, SEASONAL_WINDOW, outside=1)
    low_pass, smooth = local_lines(n, LOW_PASS_WINDOW), local_lines(n, TREND_WINDOW)
    trend = season = np.zeros(n)
    for _ in range(PASSES):
        # One row per year and one column per calendar month, so that each month is smoothed alone.
        cycle = (by_month @ (values - trend).reshape(-1, PERIOD)).ravel()
        level = moving_mean(moving_mean(moving_mean(cycle, PERIOD), PERIOD), 3)
        season = cycle[PERIOD:-PERIOD] - low_pass @ level
        trend = smooth @ (values - season)
    return trend, season


@F.pandas_udf(PARTS)
def _parts(series: pd.Series) -> pd.Series:
    out = []
    for values in series:
        trend, season = trend_and_season(np.asarray(values, float))
        out.append([{"trend": t, "seasonal": s} for t, s in zip(trend, season, strict=True)])
    return pd.Series(out)


def seasonal_death_series(inputs: MortalityInputs) -> DataFrame:
    """Monthly opioid deaths per state with their trend, season and remainder.

    Months without deaths count as 0. The parts are NULL with fewer than seven input years. A
    state has one value per month of the input years, so its series is a short array.
    """
    counts = an.grid_opioid_counts(inputs)
    ship_package(counts.sparkSession)
    series = counts.groupBy(F.floor(F.col("fips") / 1000).cast("int").alias("state_fips"), "year", "month") \
        .agg(F.sum(an.TOTAL).alias(an.TOTAL)) \
        .groupBy("state_fips").agg(F.array_sort(F.collect_list(F.struct("year", "month", an.TOTAL))).alias("s"))
    if len(inputs.years) >= LEAST_YEARS:
        series = series.withColumn("parts", _parts(F.col(f"s.{an.TOTAL}")))
    else:
        series = series.withColumn("parts", F.lit(None).cast(PARTS))
    part = F.get("parts", F.col("at"))
    rows = series.select("state_fips", "parts", F.posexplode("s").alias("at", "m")) \
        .select("state_fips", "m.*", part["trend"].alias("trend"), part["seasonal"].alias("seasonal"))
    remainder = F.col(an.TOTAL) - F.col("trend") - F.col("seasonal")
    return rows.withColumn("remainder", remainder).withColumns(
        {c: F.round(c, DECIMALS) for c in ("trend", "seasonal", "remainder")})
