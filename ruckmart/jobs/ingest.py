"""Ingest fetched files into typed tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ruckmart.functions.dates import parse_source_date
from ruckmart.schemas import FILE_SCHEMAS
from ruckmart.sources.landing import STATUSES, decode_files, file_rows, file_statuses
from ruckmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def decode_kind(files: DataFrame, kind: str) -> DataFrame:
    """Decode the files of one kind: `match`, `team` or `player`."""
    return decode_files(files.where(F.col("kind") == kind), FILE_SCHEMAS[kind])


def _with_file_date(match_rows: DataFrame) -> DataFrame:
    file_date = parse_source_date(F.col("date")).cast("date")
    return match_rows.withColumn("date", file_date).withColumnRenamed(
        "date", "file_date"
    )


def first_row_per_file(match_rows: DataFrame) -> DataFrame:
    """Return the first row of each match file, with its `date` parsed into the date column `file_date`."""
    return _with_file_date(match_rows.where(F.col("file_row") == 0).drop("file_row"))


def record_file_statuses(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `file_status` with the status of every fetched file, regardless of kind."""
    return warehouse.replace("file_status", file_statuses(decode_files(files)))


def ingest_files(files: DataFrame, kind: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite `{kind}_files` with the rows of the readable files of that kind, and return the table.

    Also writes the status of every file to `{kind}_file_status` and logs the file counts by status.
    """
    records = decode_kind(files, kind)
    observation = Observation()
    records = records.observe(
        observation,
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES),
    )
    columns = file_rows(records).columns
    if kind == "match":
        columns = first_row_per_file(file_rows(records)).columns
        records = _with_file_date(records.where("file_row IS NULL OR file_row = 0"))
    statuses = warehouse.replace_and_set_aside(
        f"{kind}_files", records, columns, aside="file_row IS NULL"
    )
    warehouse.replace(f"{kind}_file_status", file_statuses(statuses))
    log.info("%s files by status: %s", kind, observation.get)
    return warehouse[f"{kind}_files"]
