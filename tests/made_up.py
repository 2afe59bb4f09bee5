"""Builders for test input tables. All identifiers, dates and causes of death are synthetic."""

import os
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortgauge.sources.schemas import SCHEMAS

Rows = list[dict]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

LOAD_TIMESTAMP = datetime(2020, 6, 1, tzinfo=UTC)
ENGLISH_POSTCODE = {
    "pcd": "AB1 1CD",
    "ctry": "E92000001",
    "rgn": "E12000001",
    "ru11ind": "A1",
}


def make_census_row(**values) -> dict:
    """Build a census row in England that passes every rule, with ``values`` as overrides."""
    flag_columns = (
        "present_in_census",
        "present_in_cenmortlink",
        "uresindpuk11_census",
        "cen_pr_flag",
    )
    defaults = {
        "region_code_census": "E12000001",
        "dob_census": "1950-01-01",
        "sex_census": 1,
    }
    return dict.fromkeys(flag_columns, 1) | defaults | values


def death(death_id: int, **values) -> dict:
    """Build a valid English death record for June 2015, with ``values`` as overrides."""
    dates = {
        "dod": "20150615",
        "dor": "20150620",
        "dodyr": 2015,
        "dodmt": 6,
        "loaded_at": LOAD_TIMESTAMP,
    }
    person = {"nhsno": f"P{death_id}", "ageinyrs": 65, "sex": 1, "pcdr": "AB1 1CD"}
    return {"death_id": death_id} | dates | person | values


def make_hospital_record(
    record_id: int, patient_id: str | None, year: int = 2015, **values
) -> dict:
    """Build a hospital record of any type, with ``values`` as overrides."""
    keys = {"record_id": record_id, "file_year": year, "newnhsno_hes": patient_id}
    return (
        keys | {"dob_hes": "1950-01-01 00:00:00", "loaded_at": LOAD_TIMESTAMP} | values
    )


def to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the input's declared schema; missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(rows, schema)


def add_input_file(base_dir: Path | str, table_name: str, rows: Rows) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), path)
    return path


def backdate_file(path: Path) -> None:
    """Backdate the access and modification times to simulate a file arriving years late."""
    os.utime(path, (LOAD_TIMESTAMP.timestamp(), LOAD_TIMESTAMP.timestamp()))


def write_inputs(base_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_input_file(base_dir, table_name, tables.get(table_name, []))
    return str(base_dir)


_EDGE_CASE_IDENTIFIERS = [
    None,
    None,
    "",
    " ",
    "\t",
    "p1",
    "P1 ",
    "NA",
    "é",
    "é",
    "￮",
    "😀",
]
_EDGE_CASE_ISO_DATES = [
    *(
        None,
        "",
        "unknown",
        "15/06/2015",
        "2015-6-15",
        "2015-06-5 ",
        " 2015-06-15",
        "20150615",
    ),
    *(
        "2015-02-29",
        "2015-13-01",
        "0000-00-00",
        "0000-01-01",
        "+015-06-15",
        "２015-06-15",
    ),
    *(
        "1799-12-31",
        "1799-12-31 00:00:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "1900-01-01",
    ),
    *(
        "2011-03-26",
        "2011-03-27",
        "2011-03-28",
        "2015-03-30",
        "2015-03-31",
        "2015-04-01",
    ),
    *(
        "2015-06-30",
        "2015-07-01",
        "2012-02-29",
        "2021-12-30",
        "2021-12-31",
        "2015-06-159",
    ),
]
_EDGE_CASE_COMPACT_DATES = [
    *(
        None,
        "",
        "NA",
        "201506",
        "2015-06-15",
        " 20150615",
        "20150615 ",
        "20150615\n",
        "2015061５",
    ),
    *(
        "20150229",
        "20151301",
        "00000000",
        "00000101",
        "00010101",
        "99991231",
        "201506150",
    ),
    *(
        "20101231",
        "20110101",
        "20110326",
        "20110327",
        "20211230",
        "20211231",
        "20221231",
    ),
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    '"',
    '""',
    "a,b",
    'say "a"',
    "a\\",
    '\\"',
    "a\nb",
    " a ",
    "é\t",
]
_DIAGNOSES = [
    None,
    "R69X",
    "R69X",
    "r69x",
    "R69X ",
    "R69",
    "",
    "￮",
    "😀",
    *"ABCDEFGHIJKL",
]
_SECONDARY_DIAGNOSES = [
    None,
    "",
    ",",
    "A,B",
    "A, A ,a",
    "R69X, ,B",
    "\tA,A",
    "A,B,C,D,A",
    " R69X",
]


class _EdgeCaseRowGenerator:
    """Generate low-cardinality rows so duplicates, ties, boundaries and malformed text are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.75
    ) -> object:
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def day(self, first_year: int, last_year: int) -> date:
        days = self.random.randrange(365 * (last_year - first_year + 1))
        return date(first_year, 1, 1) + timedelta(days)

    def iso_date(self, first_year: int, last_year: int) -> str | None:
        time = self.pick(["", " 00:00:00", "T00:00:00.000Z"])
        return self.mostly(
            f"{self.day(first_year, last_year)}{time}", _EDGE_CASE_ISO_DATES
        )

    def identifier(self) -> str | None:
        """Sample an identifier, skewed so about a third of rows share one placeholder value."""
        sampled_id = self.mostly(
            f"P{self.random.randrange(150)}", _EDGE_CASE_IDENTIFIERS, 0.8
        )
        return self.mostly(sampled_id, ["P0"], 0.67)

    def postcode(self) -> str | None:
        template = self.mostly(
            f"AB{{}}{self.pick(['', ' ', '  '])}1CD", ["ab{} 1cd", "AB{}\t1CD"]
        )
        return self.mostly(
            template.format(self.random.randrange(20)), [None, "", " "], 0.9
        )

    def person_number(self) -> int | None:
        return self.mostly(self.random.randrange(250), [None, 7], 0.8)

    def with_copies(self, count: int, row_factory: Callable[[int], dict]) -> Rows:
        rows = [row_factory(index) for index in range(count)]
        rows += self.random.choices(rows, k=count // 5) + [rows[0]] * (count // 10)
        self.random.shuffle(rows)
        return rows

    def census_row(self, _: int) -> dict:
        regions = [None, "", "W92000004", "W92000004", "w92000004", "W92000004 "]
        flags = {
            column: self.mostly(1, [0, 2, -9, None], 0.9)
            for column in list(make_census_row())[:4]
        }
        return flags | {
            "census_person_id": self.person_number(),
            "region_code_census": self.mostly(
                f"E1200000{self.random.randrange(3)}", regions
            ),
            "dob_census": self.iso_date(1905, 2011),
            "age_census": self.mostly(
                self.random.randrange(105), [None, -9, 0, 89, 90]
            ),
            "sex_census": self.mostly(self.pick([1, 2]), [None, 0, 9], 0.85),
            "dod_deaths": self.mostly(None, [self.iso_date(2010, 2022)], 0.4),
            "dodyr_deaths": self.pick([None, 2015]),
            "nhsno_deaths": self.mostly(None, [self.identifier()], 0.6),
            "final_nhs_number": self.mostly(self.identifier(), [None]),
            "newnhsno_hes": self.mostly(None, [self.identifier()], 0.85),
            "hes_nhsno": self.mostly(None, [self.identifier()], 0.85),
        }

    def link(self, _: int) -> dict:
        scores = [None, float("nan"), 0.0, 1.0, -1.0, 90.5, 0.5]
        return {
            "census_person_id": self.person_number(),
            "key_seq": self.mostly(self.pick([1, 1, 1, 2, 3]), [None], 0.9),
            "priority": self.mostly(self.pick([1, 2]), [None], 0.9),
            "matching_method": self.pick([None, "exact", "Exact", "exact ", "￮", "😀"]),
            "prob_score": self.mostly(round(self.random.random(), 2), scores, 0.6),
        }

    def death_values(self) -> dict:
        death_date = self.day(2010, 2022)
        registration_date = death_date + timedelta(self.pick([-1, 0, 3, 20, 45, 400]))
        return {
            "nhsno": self.identifier(),
            "dod": self.mostly(f"{death_date:%Y%m%d}", _EDGE_CASE_COMPACT_DATES),
            "dor": self.mostly(
                f"{registration_date:%Y%m%d}", _EDGE_CASE_COMPACT_DATES, 0.85
            ),
            "dodyr": self.mostly(
                death_date.year, [None, 0, -1, 987, 2011, 9999, 10000], 0.85
            ),
            "dodmt": self.mostly(death_date.month, [None, 0, 3, 13], 0.85),
            "ageinyrs": self.mostly(
                self.random.randrange(105), [None, -1, 0, 2, 120, 2**31 - 1]
            ),
            "sex": self.mostly(self.pick([1, 2]), [None, -1, 0, 3, 9]),
            "pcdr": self.postcode(),
            "cause_text": self.pick(_EDGE_CASE_TEXTS),
        }

    def update(self, update_id: int) -> dict:
        change_kind = self.mostly(
            self.pick(["new", "amend", "cancel"]), ["Amend", "cancel ", ""], 0.9
        )
        return ({} if change_kind == "cancel" else self.death_values()) | {
            "update_id": update_id,
            "death_id": self.mostly(self.random.randrange(300, 460), [310], 0.67),
            "change_kind": change_kind,
            "sent_at": LOAD_TIMESTAMP + timedelta(hours=self.random.randrange(-3, 6)),
        }

    def codes(self, suffix: str) -> dict:
        return {
            f"diag_4_01{suffix}": self.pick(_DIAGNOSES),
            f"operstat{suffix}": self.pick([None, 1, 2, 8]),
            f"diag_4_other{suffix}": self.pick(_SECONDARY_DIAGNOSES),
        }

    def hospital_record(self, record_id: int) -> dict:
        year = _get_file_year(record_id)
        start_date = self.day(year, year)
        end_date = start_date + timedelta(self.pick([-1, 0, 1, 10, 60]))
        load_delay = timedelta(
            days=self.pick([5, 90, 91]), minutes=self.pick([0, 1439])
        )
        loaded_at = (
            datetime(start_date.year, start_date.month, start_date.day, tzinfo=UTC)
            + load_delay
        )
        activity_date = self.mostly(
            f"{start_date} 00:00:00", _EDGE_CASE_ISO_DATES, 0.85
        )
        return make_hospital_record(record_id, self.identifier(), year) | {
            **dict.fromkeys(
                ["admidate_hes", "apptdate_hes", "arrivaldate_hes"], activity_date
            ),
            **self.codes("_hes"),
            "dob_hes": self.iso_date(self.pick([1910, 2000]), 2022),
            "disdate_hes": self.mostly(str(end_date), [None, "", "2015-07-01"], 0.95),
            "procode_hes": self.pick([None, "", "X1", "X1", "X2", f"Y{year}"]),
            "loaded_at": self.mostly(
                loaded_at, [datetime(2021, 1, 1, tzinfo=UTC)], 0.9
            ),
        }

    def coding_row(self, record_id: int) -> dict:
        year = self.mostly(_get_file_year(record_id), [2012, 2019], 0.9)
        unknown_status = {"operstat": None} if year == 2016 else {}
        return (
            {"record_id": record_id, "file_year": year}
            | self.codes("")
            | unknown_status
        )

    def place(self, _: int) -> dict:
        postcode = self.postcode()
        return dict.fromkeys(["pcd", "pcd2", "pcds"], postcode) | {
            "ctry": self.mostly("E92000001", [None, "", "W92000004", "e92000001"]),
            "rgn": self.pick([None, "", "E12000001", "E12000002", "￮", "😀"]),
            "ru11ind": self.pick([None, "A1", "F2"]),
        }

    def estimates(self) -> Rows:
        cells = [
            {"year": year, "country": country, "sex": sex, "age": age}
            for year in (None, *range(2010, 2022))
            for country in ("England", "Wales", None)
            for sex in (1, 2, None)
            for age in (None, -1, *range(92))
        ]
        return [
            cell
            | {
                "population": self.mostly(
                    self.pick([8, 16, 40, 2000]), [None, 0, -8], 0.97
                )
            }
            for cell in cells
            for _ in range(self.mostly(1, [0, 2], 0.95))
        ]


def _get_file_year(record_id: int) -> int:
    """Map a record ID to a year in or around the study period, leaving 2014 with no rows."""
    years = [year for year in range(2010, 2023) if year != 2014]
    return years[record_id % len(years)]


def awkward_tables(seed: int) -> dict[str, Rows]:
    """Generate small inputs, guaranteeing only that rows sharing a record ID are exact duplicates."""
    generator = _EdgeCaseRowGenerator(seed)
    census = generator.with_copies(350, generator.census_row)
    return {
        "census_linked": census
        + [row | {"census_person_id": 999} for row in census[:10]],
        "linkage_info": generator.with_copies(300, generator.link),
        "death_records": generator.with_copies(
            400, lambda n: death(n) | generator.death_values()
        ),
        "death_updates": generator.with_copies(200, generator.update),
        "hes_apc": generator.with_copies(600, generator.hospital_record),
        "hes_op": generator.with_copies(700, generator.hospital_record),
        "hes_ae": generator.with_copies(300, generator.hospital_record),
        "hes_apc_extra": generator.with_copies(650, generator.coding_row),
        "hes_op_extra": generator.with_copies(600, generator.coding_row),
        "postcode_lookup": generator.with_copies(45, generator.place),
        "pop_estimates": generator.estimates(),
    }
