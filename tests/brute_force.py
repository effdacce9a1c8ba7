"""Brute-force reference implementations used to verify the library's results."""

import io
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from ruckmart.schemas import REAL, WHOLE


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def read_landed_file(file: dict) -> pa.Table | None:
    """Read a landed file as an Arrow table, or return None if it is missing or unreadable."""
    try:
        return (
            pq.read_table(io.BytesIO(file["content"]))
            if file["http_status"] == 200
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def read_landed_rows(folder: str, kind: str, schema: StructType) -> list[dict]:
    """Return the rows of all readable files of the given kind, with numbers cast to their schema types."""

    def cast_value(value: object, data_type: object) -> object:
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return None
        if data_type == WHOLE:
            return int(value) if value == int(value) else None
        return float(value) if data_type == REAL else value

    return [
        {"path": file["path"], "file_row": row_index, "fetched_at": file["fetched_at"]}
        | {
            field.name: cast_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for file in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
        if file["kind"] == kind and (table := read_landed_file(file)) is not None
        for row_index, row in enumerate(table.to_pylist())
    ]


def parse_file_date(value: datetime | int | None) -> object:
    try:
        return (
            value
            if isinstance(value, datetime)
            else datetime.strptime(str(value), "%Y%m%d")
        ).date()
    except ValueError:
        return None
