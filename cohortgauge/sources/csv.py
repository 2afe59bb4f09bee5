"""The CSV dialect used to publish results and pass them between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cohortgauge.sources.schemas import require_columns

# UTF-8 with a header, null written as NA, and quotes escaped by doubling as in RFC 4180, for
# compatibility with R and spreadsheets. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or directory with an explicit schema.

    A header that does not match the schema, or a value of the wrong type, fails the job instead
    of producing nulls. The exact string ``NA`` is read as null.
    """
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.options(**CSV_OPTIONS, **strict_options).csv(path, schema)


def import_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read external files like ``read_csv``, matching columns by name and ignoring extra ones.

    All files in a directory must have the same header.
    """
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    raw_df = spark.read.options(
        **CSV_OPTIONS | {"header": "false", "multiLine": "true"}
    ).csv(path)
    header = [name or "" for name in raw_df.first() or ()]
    fields = [
        StructField(name, column_types.get(name.lower(), StringType()))
        for name in header
    ]
    df = read_csv(spark, path, StructType(fields))
    return require_columns(df, column_types, path).select(*column_types)
