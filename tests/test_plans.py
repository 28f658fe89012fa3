"""The physical plans do what the design says: one pass over the records
with filters and column pruning at the scan, no Python in the plan, and
panels computed from the checkpointed cohort."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

import golden
from mortality_panel.plans import panel, spec
from mortality_panel.sources.lookups import OPIOID
from mortality_panel.sources.tables import MortalityInputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("plans")))
    return MortalityInputs.from_dir(spark, folder)


def test_cohort_stage_reads_the_records_once_with_pushdown(inputs):
    stage = panel.cohort_stage(inputs, panel.drug_cohort(inputs, OPIOID))
    text = plan_text(stage)
    assert text.count("death_lines.parquet") == 1, text
    assert "StringEndsWith(file_name,.txt)" in text
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text[text.index("death_lines"):]).group(1)
    assert "file_modified" not in read_schema
    assert plan_text(stage, "simple").count("Exchange hashpartitioning") == 1
    assert not any(node in text for node in PYTHON_NODES)


def test_panel_plan_has_no_python_and_no_second_scan(inputs):
    df = panel.build_panel(inputs, spec.OPIOID_RATE)
    text = plan_text(df)
    assert "death_lines.parquet" not in text
    assert "ExistingRDD" in text
    assert not any(node in text for node in PYTHON_NODES)
    # one count aggregate over the records (partial and final)
    assert len(re.findall(r"HashAggregate.*\n.*\nKeys \[3\]: \[fips#\d+, year#\d+, month#\d+\]", text)) == 2


def test_several_panels_share_one_scan(inputs):
    panels = panel.build_panels(inputs, [spec.OPIOID_RATE, spec.BENZO, spec.BENZO_EXCLUSIVE])
    texts = [plan_text(df) for df in panels.values()]
    assert all("death_lines.parquet" not in t for t in texts)
    rdds = {re.search(r"Scan ExistingRDD[^\n]*", t).group(0).split("[")[0] for t in texts}
    assert len(rdds) == 1


def test_grid_and_analysis_plans_have_no_cross_join(inputs):
    from mortality_panel.plans import analysis

    spark = inputs.death_lines.sparkSession
    plans = [panel.build_panel(inputs, spec.OPIOID_RATE),
             analysis.annual_county_rate_ci(inputs),
             analysis.state_year_death_rate(inputs),
             analysis.annual_county_panel(inputs, spec.OPIOID_RATE),
             analysis.rolling_12_month_deaths(inputs),
             analysis.top_counties_by_year(inputs),
             analysis.drug_co_involvement(inputs),
             analysis.national_monthly_series(spark, inputs)]
    for df in plans:
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, text
        assert not any(node in text for node in PYTHON_NODES)
