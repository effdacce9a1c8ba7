"""Read and write manually maintained reference tables as spreadsheet-style CSV files with a header.

An unquoted empty field is null and a quoted one is an empty string. There are no other null markers: `N/A` stays `N/A`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ruckmart.schemas import REFERENCE_TABLES

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def read_reference_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `NAME.csv`, a file or a folder of files, with the table's declared schema.

    The read fails on a header mismatch, a wrong number of fields or a value that can't be parsed as its type.
    """
    reader = spark.read.schema(REFERENCE_TABLES[name]).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        # Use a random marker: Spark reads even quoted strings as null if they equal nullValue (empty by default).
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(f"{folder}/{name}.csv")


def write_reference_file(df: DataFrame, folder: str, name: str) -> None:
    """Export a table as CSV for editing. Values round-trip through `read_reference_file`."""
    df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}.csv")
