"""Deaths that two files report with a small difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortality_panel.functions.layout import field
from mortality_panel.operators import cohort as co
from mortality_panel.operators import linkage
from mortality_panel.plans import panel as pn
from mortality_panel.plans.surveillance import RECORD_AXIS
from mortality_panel.sources.lookups import UNDERLYING
from mortality_panel.sources.tables import MortalityInputs

IDENTITY = ("file_name", "line_no")
# What may differ between two reports of a death, besides one of its conditions.
PERSON = ("month", "sex", "age", "race", "hispanic")
# What both reports must agree on.
PLACE = ("year", "fips", "edu89", "edu03", "underlying", "recodes")
LIKELY = 0.5


def overdose_reports(inputs: MortalityInputs) -> DataFrame:
    """Screened overdose deaths with their conditions, each line once."""
    codes = F.array(*[F.trim(F.substring("line", at, 4)) for at in RECORD_AXIS])
    keep = {"underlying": field("underlying"),
            # The recodes and counts in front of the single conditions.
            "recodes": F.substring(field("contributing"), 1, 15),
            "conditions": F.array_sort(F.array_distinct(F.array_remove(codes, "")))}
    scanned = pn.cohort_scan(inputs, co.underlying_match(inputs.codes(UNDERLYING)), keep)
    return co.screen_fields(pn.cohort_rows(scanned), inputs.state_codes, keep=tuple(keep)) \
        .select(*IDENTITY, *PLACE, *PERSON, "conditions")


def _levels() -> dict[str, tuple[Column, int]]:
    """Per compared field its level of agreement in a pair, and the number of levels."""
    levels = {name: (F.when(F.col(f"one.{name}") == F.col(f"other.{name}"), 0).otherwise(1), 2)
              for name in PERSON}
    one, other = F.col("one.conditions"), F.col("other.conditions")
    differ = F.greatest(F.size(F.array_except(one, other)), F.size(F.array_except(other, one)))
    return levels | {"conditions": (F.least(differ, F.lit(2)), 3)}


def _judged(pairs: DataFrame, fields: tuple[str, ...], unrelated: dict[str, list[float]]) -> DataFrame:
    """The pairs with the ``probability`` that both reports are of one death."""
    levels = _levels()
    pattern = F.concat(*[levels[f][0].cast("string") for f in fields])
    compared = pairs.select(F.col("one.file_name").alias("file_name"), F.col("one.line_no").alias("line_no"),
                            F.col("other.file_name").alias("other_file"),
                            F.col("other.line_no").alias("other_line_no"), pattern.alias("pattern")) \
        .checkpoint(eager=True)
    counted = {tuple(map(int, r["pattern"])): r["count"]
               for r in compared.groupBy("pattern").count().collect()}
    chances = linkage.match_chances(counted, [unrelated[f] for f in fields])
    rows = [("".join(map(str, p)), c) for p, c in chances.items()]
    return compared.join(pairs.sparkSession.createDataFrame(rows, "pattern string, probability double"),
                         "pattern").drop("pattern")


def probable_duplicates(inputs: MortalityInputs) -> DataFrame:
    """Pairs of reports in different files that are probably one overdose death.

    Both agree on year, county, education and underlying cause. They are compared twice:
    reports with the same conditions by their personal data, and reports of the same
    person by their conditions. Of large blocks, only pairs that differ in little remain.
    """
    reports = overdose_reports(inputs)
    unrelated = linkage.level_shares(linkage.unrelated_pairs(reports, IDENTITY), _levels())
    half = len(PERSON) // 2
    by_conditions = linkage.block_pairs(
        reports, F.xxhash64(*PLACE, "conditions"),
        F.array(F.xxhash64(F.lit(0), *PERSON[:half]), F.xxhash64(F.lit(1), *PERSON[half:])), "file_name")
    # Sets that differ in one condition are equal without it.
    without_one = F.transform("conditions", lambda c: F.xxhash64(F.array_remove(F.col("conditions"), c)))
    by_person = linkage.block_pairs(reports, F.xxhash64(*PLACE, *PERSON), without_one, "file_name")
    found = _judged(by_conditions, PERSON, unrelated) \
        .union(_judged(by_person, ("conditions",), unrelated))
    return found.groupBy("file_name", "line_no", "other_file", "other_line_no") \
        .agg(F.max("probability").alias("probability")).where(F.col("probability") > LIKELY)
