"""Hand-worked expected panels of the golden fixture (see golden.py)."""

from __future__ import annotations

import pytest

import golden
from mortality_panel.plans import jobs, panel, spec
from mortality_panel.sources.records import scan_record_files
from mortality_panel.sources.tables import MortalityInputs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def nonzero(df, total):
    """{fips_bymonth: {column: value}} of rows with deaths, zero counts left out."""
    out = {}
    for row in df.where(f"{total} > 0").collect():
        d = row.asDict()
        key = d.pop("fips_bymonth")
        out[key] = {k: v for k, v in d.items() if isinstance(v, int) and v != 0
                    and k not in ("fips", "year", "month", "state_fips", "yearmonth", "poptot")}
        out[key]["poptot"] = d.get("poptot")
        out[key]["death_rate"] = d.get("death_rate")
    return out


RATE_EXPECTED = {
    1001201706: dict(opioid_death=1, white=1, female=1, white_female=1, age_85andover=1,
                     edu_8th=1, poptot=50000, death_rate=1 / 50000),
    1001201801: dict(opioid_death=4, black=1, white=2, hispanic=1, female=1, male=2, na=1,
                     hisp_female=1, white_male=1, age_25_34=1, age_35_44=1, age_unk=1,
                     edu_8th=1, edu_high=1, edu_college=1, poptot=50000, death_rate=4 / 50000),
    56045201812: dict(opioid_death=1, black=1, hispanic=1, male=1, hisp_male=1, age_45_54=1,
                      edu_grad=1, poptot=0, death_rate=None),
}


def test_opioid_rate_panel(spark, tables):
    df = jobs.opioid_rate_panel(spark, tables)
    assert df.count() == 72
    got = nonzero(df, "opioid_death")
    assert got == RATE_EXPECTED


def test_opioid_county_month_panel(spark, tables):
    df = jobs.opioid_county_month_panel(spark, tables)
    assert df.count() == 72
    keep = {"opioid_death", "asian", "black", "white", "hispanic"}
    expected = {}
    for key, vals in RATE_EXPECTED.items():
        e = {k: v for k, v in vals.items() if k in keep or (k.startswith("age_") and k != "age_unk")}
        if "age_unk" in vals:
            e["age_notstated"] = vals["age_unk"]
        e["poptot"] = None
        e["death_rate"] = None
        expected[key] = e
    assert nonzero(df, "opioid_death") == expected


def test_benzo_panels(spark, tables):
    benzo = nonzero(jobs.benzo_county_month_panel(spark, tables), "benzo_death")
    assert benzo == {
        1001201801: dict(benzo_death=2, white=1, hispanic=1, female=1, male=1, hisp_female=1,
                         age_35_44=1, age_unk=1, edu_college=1, poptot=50000, death_rate=None),
        1003201802: dict(benzo_death=1, asian=1, female=1, asian_female=1, age_15_24=1,
                         edu_unk=1, poptot=0, death_rate=None),
    }
    exclusive = nonzero(jobs.benzo_exclusive_panel(spark, tables), "benzo_death")
    assert exclusive == {
        1001201801: dict(benzo_death=2, other=1, hispanic=1, female=1, male=1, hisp_female=1,
                         other_male=1, age_35_44=1, age_unk=1, edu_college=1, poptot=50000,
                         death_rate=None),
        1003201802: dict(benzo_death=1, asian=1, female=1, asian_female=1, age_15_24=1,
                         edu_unk=1, poptot=0, death_rate=None),
    }


def test_flag_totals(spark, tables):
    rows = {r.year: r for r in jobs.flag_totals(spark, tables).collect()}
    assert rows[2018].lines == 14
    assert (rows[2018].underlying, rows[2018].opioid) == (13, 12)
    assert (rows[2017].lines, rows[2017].underlying, rows[2017].opioid) == (1, 1, 1)


def test_rejection_reasons(spark, tables):
    reasons = {(r.line_no, r.reason) for r in jobs.cohort_rejections(spark, tables).collect()}
    assert reasons == {(100, "state"), (110, "county"), (120, "off_spine"), (130, "off_spine"),
                       (140, "age"), (150, "hispanic")}


def test_text_file_scan_matches_table(spark, tables, tmp_path):
    folder = golden.write_text_files(str(tmp_path))
    lines = scan_record_files(spark, folder)
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == {golden.ALL_2017, golden.ALL_2018}
    inputs = MortalityInputs.from_dir(spark, tables).with_death_lines(lines)
    got = nonzero(panel.build_panel(inputs, spec.OPIOID_RATE), "opioid_death")
    assert got == RATE_EXPECTED
