"""Decode fetched Parquet files on the executors.

The source has one small file per match, team and player, with schema drift between files. Spark's Parquet reader
either fails on the mixed types or, when set to ignore corrupt files, silently drops valid ones. Tasks therefore read
each file with Arrow.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ruckmart.operators.rows import repartition_if_small
from ruckmart.runtime import register_module_by_value
from ruckmart.schemas import LANDING_FILES, TEXT, WHOLE, subset
from ruckmart.sources.conform import conform

register_module_by_value(__name__)

HTTP_OK = 200
STATUSES = ("missing", "unreadable", "empty", "ok")

# Approximate limit on the decoded rows a task buffers, regardless of file size.
_MAX_ROWS_IN_MEMORY = 65_536
# Also limit the number of buffered files, since each column of a file takes kilobytes even for a single row.
_MAX_FILES_IN_MEMORY = 256
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_FILE_METADATA_COLUMNS = ("path", "kind", "fetched_at")
_FILE_STATUS_SCHEMA = (
    StructType().add("status", TEXT).add("row_count", WHOLE).add("column_count", WHOLE)
)


def use_small_file_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to 2 MB, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(2 << 20))


def decode_files(files_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Decode each landed file into one status record and, if `schema` is given, one record per data row.

    Split the result with `file_statuses` and `file_rows`. If both are needed, materialize it first so that each
    file is opened only once.
    """
    use_small_file_batches(files_df.sparkSession)
    declared_schema = StructType([]) if schema is None else schema
    output_schema = StructType(
        [
            *subset(LANDING_FILES, _FILE_METADATA_COLUMNS),
            *_FILE_STATUS_SCHEMA,
            StructField("file_row", WHOLE),
            *declared_schema,
        ]
    )
    decode = partial(
        _decode_batches,
        declared=to_arrow_schema(declared_schema),
        records=to_arrow_schema(output_schema),
    )
    return repartition_if_small(files_df).mapInArrow(decode, output_schema)


def file_statuses(records: DataFrame) -> DataFrame:
    """Return each file's status (`missing`, `unreadable`, `empty` or `ok`), with row and column counts if readable."""
    return records.where(F.col("file_row").isNull()).select(
        "path", "kind", *_FILE_STATUS_SCHEMA.names
    )


def file_rows(records: DataFrame) -> DataFrame:
    """Return the data rows of all readable files, with `path`, `fetched_at` and a zero-based `file_row` index."""
    return records.where(F.col("file_row").isNotNull()).drop(
        "kind", *_FILE_STATUS_SCHEMA.names
    )


def _validate_and_count_rows(chunks: Iterable[pa.Table | pa.RecordBatch]) -> int:
    """Count rows, raising on corruption that the reader doesn't detect, such as invalid UTF-8."""
    row_count = 0
    for chunk in chunks:
        chunk.validate(full=True)
        row_count += chunk.num_rows
    return row_count


def _decode_file(
    http_status: int | None, content: pa.Scalar
) -> tuple[dict, Iterable[pa.Table]]:
    """Return a file's status and row chunks. The whole file is validated first, so a corrupt file yields no rows."""
    if http_status != HTTP_OK:
        return {"status": "missing"}, []
    if not content.is_valid:
        return {"status": "unreadable"}, []
    try:
        file = pq.ParquetFile(
            pa.BufferReader(content.as_buffer()), page_checksum_verification=True
        )
        if file.metadata.num_rows <= _MAX_ROWS_IN_MEMORY:
            chunks = [file.read(use_threads=False)]
            row_count = _validate_and_count_rows(chunks)
        else:
            row_count = _validate_and_count_rows(
                file.iter_batches(_MAX_ROWS_IN_MEMORY, use_threads=False)
            )
            chunks = map(
                pa.table, file.iter_batches(_MAX_ROWS_IN_MEMORY, use_threads=False)
            )
        column_count = len(file.schema_arrow.names)
    except (pa.ArrowException, OSError, ValueError):
        return {"status": "unreadable"}, []
    status = {
        "status": "ok" if row_count else "empty",
        "row_count": row_count,
        "column_count": column_count,
    }
    return status, chunks if row_count else []


def _concat_columns(records: pa.Schema, *tables: pa.Table) -> list[pa.RecordBatch]:
    """Concatenate equal-length tables column-wise into batches with the `records` schema."""
    columns = {
        name: table.column(name) for table in tables for name in table.column_names
    }
    return conform(pa.table(columns), records).combine_chunks().to_batches()


def _build_row_records(
    pending: list[tuple[int, int, pa.Table]],
    file_metadata: pa.Table,
    declared: pa.Schema,
    records: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Build records from (file index, row offset, chunk) tuples, conforming per distinct schema instead of per file."""
    chunks_by_schema = defaultdict(list)
    for file_index, row_offset, chunk in pending:
        chunks_by_schema[
            chunk.schema.remove_metadata().serialize().to_pybytes()
        ].append((file_index, row_offset, chunk))
    for group in chunks_by_schema.values():
        file_indices = np.concatenate(
            [np.full(chunk.num_rows, file_index) for file_index, _, chunk in group]
        )
        row_indices = np.concatenate(
            [row_offset + np.arange(chunk.num_rows) for _, row_offset, chunk in group]
        )
        rows = conform(pa.concat_tables(chunk for _, _, chunk in group), declared)
        yield from _concat_columns(
            records,
            file_metadata.take(file_indices),
            pa.table({"file_row": row_indices}),
            rows,
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], declared: pa.Schema, records: pa.Schema
) -> Iterator[pa.RecordBatch]:
    status_schema = pa.schema(records.field(name) for name in _FILE_STATUS_SCHEMA.names)
    for batch in batches:
        file_metadata = pa.table(batch.select(_FILE_METADATA_COLUMNS))
        statuses, pending, pending_rows = [], [], 0
        for file_index, (http_status, content) in enumerate(
            zip(batch["http_status"].to_pylist(), batch["content"])
        ):
            status, chunks = _decode_file(http_status, content)
            statuses.append(status)
            row_offset = 0
            for chunk in chunks if len(declared) else ():
                pending.append((file_index, row_offset, chunk))
                row_offset += chunk.num_rows
                pending_rows += chunk.num_rows
                if (
                    pending_rows >= _MAX_ROWS_IN_MEMORY
                    or len(pending) >= _MAX_FILES_IN_MEMORY
                ):
                    yield from _build_row_records(
                        pending, file_metadata, declared, records
                    )
                    pending, pending_rows = [], 0
        yield from _build_row_records(pending, file_metadata, declared, records)
        yield from _concat_columns(
            records, file_metadata, pa.Table.from_pylist(statuses, status_schema)
        )
