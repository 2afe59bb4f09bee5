"""Locate, load and validate the study's input tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import StructType

from cohortgauge import study
from cohortgauge.sources import filesystem
from cohortgauge.sources.csv import import_csv
from cohortgauge.sources.schemas import (
    INLINE_CODING_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    MissingInputError,
    require_columns,
)
from cohortgauge.sources.yearly import read_tables, union_yearly_tables
from cohortgauge.study import Years, YearsByType

Source = str | Mapping[str, str]
TablesByType = Mapping[str, DataFrame]

_STUDY_YEARS = {
    **{f"hes_{kind}": years for kind, years in study.ACTIVITY_YEARS.items()},
    **{f"hes_{kind}_extra": study.SEPARATE_CODING_YEARS for kind in study.CODED_TYPES},
}

# Sentinel values by data type, read instead of null when a streamed file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'cohortgauge: this file lacks the column'",
    "int": "-2147480123",
    "bigint": "-9223372036854770123L",
    "timestamp": "TIMESTAMP '0002-03-04 05:06:07.890123Z'",
}


def get_input_paths(input_dir: str) -> dict[str, str]:
    """Map each input name to its ``NAME.parquet`` file or directory under ``input_dir``."""
    return {name: f"{input_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS}


class Inputs:
    """The input tables of one run.

    ``source`` is a directory of ``NAME.parquet``, or maps input names to locations. A location is

    * a path (it contains ``/``) to Parquet, or to CSV if it ends in ``.csv``;
    * a catalog table, such as ``registry.deaths``; or
    * a name template for yearly hospital tables, such as ``hospital.op_hes_{year}_std``.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._locations = (
            source if isinstance(source, Mapping) else get_input_paths(str(source))
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Open an input and check that it has the required columns."""
        return self._checked(name, _STUDY_YEARS.get(name, ()))

    def optional(self, name: str) -> DataFrame | None:
        """Load an input, or return ``None`` if it has no location or its path does not exist."""
        location = self._locations.get(name)
        is_missing = (
            not location
            or "/" in location
            and not filesystem.glob(self.spark, location)
        )
        return None if is_missing else self[name]

    def location(self, name: str) -> str:
        """Return an input's location. An unknown name is treated as a location itself."""
        return self._locations.get(name, name)

    def table(self, name: str, years: Years, columns: Collection[str]) -> DataFrame:
        """Load a table by input name or location, and validate that it has ``columns``.

        For a yearly template, only the tables for ``years`` must exist, and each is validated.
        """
        if name in SCHEMAS and name not in self._locations:
            raise MissingInputError(f"no location given for {name}")
        location = self.location(name)
        if "/" in location and not filesystem.glob(self.spark, location):
            raise MissingInputError(f"{name} not found at {location}")
        if "{year}" in location and "/" not in location:
            return union_yearly_tables(
                self.spark, location, sorted(set(years)), columns
            )
        return require_columns(self._open(name, location), columns, name)

    def hospital(
        self, years_by_type: YearsByType = study.ACTIVITY_YEARS
    ) -> TablesByType:
        """Load hospital records for the given activity types, covering at least the given years."""
        return {
            kind: self._checked(f"hes_{kind}", years_by_type[kind])
            for kind in years_by_type
        }

    def coding(self) -> tuple[TablesByType, TablesByType]:
        """Load the records of the clinically coded types, and their separate coding tables."""
        records = self.hospital(
            {kind: study.ACTIVITY_YEARS[kind] for kind in study.CODED_TYPES}
        )
        for kind, table in records.items():
            require_columns(table, INLINE_CODING_COLUMNS, f"hes_{kind}")
        return records, {kind: self[f"hes_{kind}_extra"] for kind in records}

    def _checked(self, name: str, years: Years) -> DataFrame:
        if name not in SCHEMAS:
            raise MissingInputError(f"there is no input called {name}")
        return self.table(name, years, REQUIRED_COLUMNS[name])

    def _open(self, name: str, location: str) -> DataFrame:
        if location.endswith(".csv"):
            return import_csv(self.spark, location, SCHEMAS[name])
        if "/" in location:
            return self.spark.read.parquet(location)
        return read_tables(self.spark, [location])[0]


class StreamingInputs(Inputs):
    """The inputs as Parquet file streams, read in micro-batches of about ``batch_bytes``.

    Any file that is missing a column used by the job fails the stream, whenever it arrives.
    """

    def __init__(self, spark: SparkSession, source: Source, batch_bytes: int):
        super().__init__(spark, source)
        self._batch_bytes = batch_bytes

    def so_far(self, name: str) -> DataFrame:
        """Read the files currently in a streaming source as a static DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._locations[name])

    def table(self, name: str, years: Years, columns: Collection[str]) -> DataFrame:
        """Load an input as a stream. Its location must be a path."""
        if "/" not in (location := self._locations.get(name, "/")):
            raise MissingInputError(
                f"{name} must be a path to be read as a stream: {location}"
            )
        return super().table(name, years, columns)

    def _open(self, name: str, location: str) -> DataFrame:
        if filesystem.is_file(self.spark, location):
            # The file source accepts a directory or a glob pattern, but not a single file.
            parent_dir, _, file_name = location.rpartition("/")
            location = f"{parent_dir}/{{{file_name}}}"
        # By default, maxFileAge skips files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": self._batch_bytes, "maxFileAge": "36500d"}
        schema = StructType.fromDDL(SCHEMAS[name])
        validated_columns = {}
        for field in schema:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error = raise_error(
                f"a file of {name} lacks the required column {field.name}"
            )
            value = col(field.name)
            validated_columns[field.name] = when(
                value == expr(sentinel), error
            ).otherwise(value)
        stream_df = (
            self.spark.readStream.schema(schema).options(**options).parquet(location)
        )
        return stream_df.withColumns(validated_columns)
