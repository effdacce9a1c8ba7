"""Load the manually maintained reference tables into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ruckmart.functions.numbers import sum_or_zero
from ruckmart.operators.rows import literal_table, union_by_name
from ruckmart.schemas import REFERENCE_TABLES
from ruckmart.sources.reference_files import read_reference_file
from ruckmart.sources.tables import Tables
from ruckmart.sources.warehouse import Warehouse


def reference_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the seven reference tables from a folder of CSV files."""
    return {name: read_reference_file(spark, folder, name) for name in REFERENCE_TABLES}


def load_reference_tables(tables: Tables, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the seven reference tables. If any of them can't be read, none is changed."""
    return warehouse.replace_all({name: tables[name] for name in REFERENCE_TABLES})


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile each column to verify a load: row, null and distinct counts, and total string length."""

    def cast_to_string(field: StructField) -> str:
        # Adding zero normalizes -0.0 to 0.0. They are equal but would cast to different strings.
        return f"string(`{field.name}`{' + 0' if field.dataType == DoubleType() else ''}) AS `{field.name}`"

    unpivoted = union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", *map(cast_to_string, df.schema)
        ).unpivot("table_name", None, "column_name", "value")
        for name, df in tables.items()
    )
    column_metadata = literal_table(
        unpivoted.sparkSession,
        [
            {
                "table_name": name,
                "column_name": field.name,
                "is_text": field.dataType == StringType(),
            }
            for name, df in tables.items()
            for field in df.schema
        ],
    )
    return (
        union_by_name(
            [
                column_metadata,
                unpivoted.groupBy("table_name", "column_name", "value").count(),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.when(
                F.max("is_text"), sum_or_zero(F.length("value") * F.col("count"))
            ).alias("total_chars"),
        )
    )
