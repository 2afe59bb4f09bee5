"""The dates, codes and rules that define the 2011 census cohort study.

Operators and column functions do not hard-code these values; plans pass them in as defaults.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple


class DateRange(NamedTuple):
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def checked(self) -> "DateRange":
        """Return this range, or raise ``ValueError`` if it ends before it begins."""
        if self.first > self.last:
            raise ValueError(
                f"the period ends before it begins: {self.first}..{self.last}"
            )
        return self


class CodingEra(NamedTuple):
    """The source table and columns for clinical codes, from ``first_year`` until the next era.

    ``table`` is a template with a ``{type}`` placeholder. It names an input or a table containing
    all years or, if it also has a ``{year}`` placeholder, one catalog table per year.
    ``diagnosis`` and ``operstat`` are column names.
    """

    first_year: int
    table: str
    diagnosis: str
    operstat: str


Years = Sequence[int]
YearsByType = Mapping[str, Years]
CodingEras = Sequence[CodingEra]

# Study periods. Hospital file years run from April to March.
CENSUS_DAY = date(2011, 3, 27)
FOLLOW_UP = DateRange(CENSUS_DAY, date(2021, 12, 30))
MORTALITY_YEARS = DateRange(date(2011, 1, 1), date(2022, 12, 31))
COHORT_YEARS = range(2011, 2022)
EXTENDED_FOLLOW_UP = DateRange(date(2011, 7, 1), date(2022, 12, 31))
EXTENDED_YEARS = range(2011, 2023)
BENCHMARK_YEARS = range(2011, 2021)
DELIVERED_YEARS = range(2010, 2023)
ACTIVITY_YEARS: YearsByType = {
    "apc": COHORT_YEARS,
    "op": COHORT_YEARS,
    "ae": range(2011, 2020),
}

# Clinical codes are in separate "extra" tables through 2019, and on the main record afterward.
CODED_TYPES = ("apc", "op")
SEPARATE_CODING_YEARS = range(2011, 2020)
INLINE_CODING_YEARS = range(2020, 2022)
CODING_ERAS: CodingEras = (
    CodingEra(date.min.year, "hes_{type}_extra", "diag_4_01", "operstat"),
    CodingEra(INLINE_CODING_YEARS[0], "hes_{type}", "diag_4_01_hes", "operstat_hes"),
)

# The data delivery date, used as a suffix in the names of saved extracts.
SNAPSHOT_SUFFIX = "20230116"

# Inclusion rules, in the order the study applies them; a rule passes when its column is 1.
# Death and hospital coverage are based on usual residents. The follow-up cohort must also be
# linked to the patient register.
RESIDENT_RULES = ("present_in_census", "present_in_cenmortlink", "uresindpuk11_census")
LINKED_RULE = "cen_pr_flag"
COHORT_RULES = (*RESIDENT_RULES, LINKED_RULE)

# Codes used by the source systems.
ENGLAND_CODE = "E92000001"
WALES_CODE = "W92000004"
MALE_CODE = 1
FEMALE_CODE = 2
UNKNOWN_DIAGNOSIS_CODE = "R69X"
MISSING_PROCEDURE_STATUS = 1
UNKNOWN_BIRTH_DATE = date(1799, 12, 31)

# Population estimates group everyone of this age and over into one age band.
AGE_CAP = 90
# Patients up to this age may have been born after the census.
MAX_AGE_BORN_AFTER_CENSUS = 10
