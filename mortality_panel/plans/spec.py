"""Panel specifications: which deaths to count and which columns to produce.

The four panels differ only in data: the drug code set, the name of the
total, the race recodes, whether sex and education are counted, the label of
age code 12, and whether state codes, population and a rate are attached.
"""

from __future__ import annotations

from dataclasses import dataclass

from mortality_panel.functions import recodes
from mortality_panel.operators import crosstab as ct
from mortality_panel.sources.lookups import BENZODIAZEPINE, OPIOID


@dataclass(frozen=True)
class PanelSpec:
    drug_set: str
    total: str
    race: ct.CountGroup = ct.RACE
    race_sex: ct.CountGroup | None = ct.RACE_SEX
    sex_and_education: bool = True
    age_unknown: str = recodes.AGE_UNKNOWN
    state_codes: bool = True
    population: bool = True
    rate: bool = False

    @property
    def groups(self) -> list[ct.CountGroup]:
        """Count groups in output column order."""
        groups = [self.race, ct.HISPANIC]
        if self.sex_and_education:
            groups.append(ct.SEX)
        if self.race_sex is not None:
            groups.append(self.race_sex)
        groups.append(ct.age_group(self.age_unknown))
        if self.sex_and_education:
            groups.append(ct.EDUCATION)
        return groups

    @property
    def count_columns(self) -> list[str]:
        return ct.count_columns(self.groups, self.total)

    @property
    def key_columns(self) -> list[str]:
        keys = ["fips", "county", "state", "year", "month", "fips_bymonth"]
        if self.state_codes:
            keys += ["state_fips", "state_abbr", "yearmonth"]
        return keys

    @property
    def columns(self) -> list[str]:
        cols = self.key_columns + self.count_columns
        if self.population:
            cols.append("poptot")
        if self.rate:
            cols.append("death_rate")
        return cols


# Opioid deaths by race, Hispanic origin and age, on the county-month grid.
OPIOID_COUNTY_MONTH = PanelSpec(drug_set=OPIOID, total="opioid_death", race_sex=None,
                                sex_and_education=False, age_unknown=recodes.AGE_NOT_STATED,
                                state_codes=False, population=False)
# All demographic groups, state codes, population and the monthly rate.
OPIOID_RATE = PanelSpec(drug_set=OPIOID, total="opioid_death", rate=True)
# Benzodiazepine deaths, all groups and population, no rate.
BENZO = PanelSpec(drug_set=BENZODIAZEPINE, total="benzo_death")
# Benzodiazepine deaths with mutually exclusive race and Hispanic groups.
BENZO_EXCLUSIVE = PanelSpec(drug_set=BENZODIAZEPINE, total="benzo_death",
                            race=ct.RACE_EXCLUSIVE, race_sex=ct.RACE_SEX_EXCLUSIVE)
