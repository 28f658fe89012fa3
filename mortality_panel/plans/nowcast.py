"""Estimate final death counts while record files are still landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.operators import cohort as co
from mortality_panel.plans import panel as pn
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs


def landing_year(time: str | Column = "file_modified") -> Column:
    """Calendar year (UTC) of a time, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")))


def year_growth(landed: DataFrame, as_of: int, first_year: int, last_year: int) -> DataFrame:
    """How much the deaths known by the end of ``as_of`` are expected to grow, per year of death.

    ``landed`` counts deaths per ``year`` of death and ``delay``, the years until they
    landed: the reporting triangle, as years near ``as_of`` lack their long delays. The growth
    from delay k to k + 1 is taken over the years that have both, and a year is expected to
    grow by all steps it still lacks. A step that no death tells about is 1.
    """
    from_k = F.greatest(F.lit(as_of - last_year), F.col("delay") - 1)
    to_k = F.lit(as_of - 1) - F.col("year")
    steps = landed.where(from_k <= to_k) \
        .select("delay", "deaths", F.explode(F.sequence(from_k, to_k)).alias("k")) \
        .groupBy("k").agg(F.sum("deaths").alias("later"),
                          F.sum(F.when(F.col("delay") <= F.col("k"), F.col("deaths"))).alias("earlier"))
    growth = F.coalesce(F.try_divide("later", "earlier"), F.lit(1.0))
    # Step k is still ahead of the years of death from as_of - k on.
    ahead = F.greatest(F.lit(as_of) - F.col("k"), F.lit(first_year))
    return steps.where(ahead <= last_year) \
        .select(F.explode(F.sequence(ahead, F.lit(last_year))).alias("year"), growth.alias("growth")) \
        .groupBy("year").agg(F.product("growth").alias("growth"))


def nowcast_deaths(inputs: MortalityInputs, as_of: int | None = None) -> DataFrame:
    """Opioid deaths per state and month: those reported, and how many to expect in the end.

    ``as_of`` is the last calendar year whose landed files count, by default that in which
    the first file of the latest year of death landed. Late files add deaths for years, so
    recent months look too low; they are raised by how much earlier years still grew.
    """
    scanned = pn.cohort_scan(inputs, pn.drug_cohort(inputs, OPIOID), every_line=("file_modified",))
    years = inputs.years
    if as_of is None:
        latest = scanned.where(F.col("year") == max(years, default=0))
        as_of = latest.agg(landing_year(F.min("file_modified")).alias("y")).first()["y"] or 0
    deaths = co.on_spine(pn.counties(inputs), co.screen_fields(
        pn.cohort_rows(scanned), inputs.state_codes, keep=("file_modified",)))
    state = F.floor(F.col("fips") / 1000).cast("int").alias("state_fips")
    landed = deaths.withColumn("landed", landing_year()).where(F.col("landed") <= as_of) \
        .groupBy(state, "year", "month", (F.col("landed") - F.col("year")).alias("delay")) \
        .agg(F.count(F.lit(1)).alias("deaths"))
    growth = year_growth(landed.groupBy("year", "delay").agg(F.sum("deaths").alias("deaths")),
                         as_of, min(years, default=0), max(years, default=0))
    grid = pn.counties(inputs).select(state).distinct() \
        .withColumn("year", F.explode(F.lit(years).cast("array<int>"))) \
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    reported = landed.groupBy("state_fips", "year", "month").agg(F.sum("deaths").alias("reported"))
    return grid.join(reported, ["state_fips", "year", "month"], "left").join(growth, "year", "left") \
        .select("state_fips", "year", "month", F.coalesce("reported", F.lit(0)).alias("reported"),
                F.coalesce(F.col("reported") * F.coalesce("growth", F.lit(1.0)), F.lit(0.0))
                .alias("expected_final"))
