"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from mortality_panel.functions import recodes
from mortality_panel.functions.codes import contains_any, is_digits, validate_codes


def test_code_sets_reject_empty_and_blank():
    with pytest.raises(ValueError):
        validate_codes([])
    with pytest.raises(ValueError):
        validate_codes(["T401", " "])
    with pytest.raises(ValueError):
        validate_codes(["T401", None])


def test_contains_any_is_a_literal_case_sensitive_substring_search(spark):
    codes = ["X42", "T4.1", "a|b", "Ü1"]
    texts = ["X42 ", "X420", "x42", "T401", "T4.1", "zzT4.1zz", "a|b", "ab", "Ü1", "U1", "", "    "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", contains_any(F.col("t"), codes).alias("m")).collect()}
    assert got == {t: any(c in t for c in codes) for t in texts}


def test_is_digits_accepts_only_ascii_digit_strings(spark):
    texts = ["05", "5", " 5", "5 ", "-1", "+1", "", "  ", "٣", "12\r", "999", "0a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", is_digits(F.col("t")).alias("ok")).collect()}
    assert got == {t: t != "" and all(c in "0123456789" for c in t) for t in texts}


def _py_labels(hisp, race, sex, age, e89, e03):
    """The recode rules written out as plain Python, first match wins."""
    race_name = {1: "white", 2: "black", 4: "asian"}.get(race)
    sex_name = {"M": "male", "F": "female"}.get(sex)
    rs = None
    if hisp <= 5 and sex_name:
        rs = f"hisp_{sex_name}"
    elif race_name and sex_name:
        rs = f"{race_name}_{sex_name}"
    rsx = rs if rs else (f"other_{sex_name}" if hisp > 5 and sex_name else None)
    bands = list(recodes.AGE_BANDS) + ["age_unk"]
    edu = None
    for label, c89, c03 in recodes.EDUCATION_RULES:
        if e89 in c89 or e03 in c03:
            edu = label
            break
    return {
        "hispanic_group": "hispanic" if hisp <= 5 else None,
        "race_group": race_name,
        "race_x_group": (race_name or "other") if hisp > 5 else None,
        "age_group": bands[age - 1] if 1 <= age <= 12 else None,
        "sex_group": sex_name or "na",
        "race_sex_group": rs,
        "race_sex_x_group": rsx,
        "education_group": edu,
    }


def test_recodes_match_python_rules(spark):
    grid = list(itertools.product([0, 5, 6, 9], [1, 2, 3, 4, 5, 9], ["M", "F", "U", " "],
                                  [0, 1, 12, 13], ["  ", "08", "13", "17", "99"], [" ", "1", "9"]))
    df = spark.createDataFrame(grid, "hispanic int, race int, sex string, age int, edu89 string, edu03 string")
    labelled = df.select("*",
                         recodes.hispanic_label().alias("hispanic_group"),
                         recodes.race_label().alias("race_group"),
                         recodes.race_exclusive_label().alias("race_x_group"),
                         recodes.age_label().alias("age_group"),
                         recodes.sex_label().alias("sex_group"),
                         recodes.race_sex_label().alias("race_sex_group"),
                         recodes.race_sex_exclusive_label().alias("race_sex_x_group"),
                         recodes.education_label().alias("education_group"))
    for r in labelled.collect():
        d = r.asDict()
        want = _py_labels(d["hispanic"], d["race"], d["sex"], d["age"], d["edu89"], d["edu03"])
        assert {k: d[k] for k in want} == want, d


def test_month_names(spark):
    df = spark.createDataFrame([(m,) for m in range(0, 14)], "month int")
    got = {r.month: r.n for r in df.select("month", recodes.month_name().alias("n")).collect()}
    assert got[1] == "january" and got[12] == "december"
    assert got[0] is None and got[13] is None
