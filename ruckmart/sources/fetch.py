"""Download source files by ID on the executors."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ruckmart.runtime import materialize, register_module_by_value
from ruckmart.schemas import LANDING_FILES

register_module_by_value(__name__)

_MAX_FILES_IN_MEMORY = 256


def fetch_files(
    ids_df: DataFrame,
    kind: str,
    base_url: str,
    *,
    timeout_seconds: float = 10,
    requests_per_task: int = 4,
) -> DataFrame:
    """Fetch `BASE_URL/KIND/ID.parquet` for each distinct ID in a single-column DataFrame, as `LANDING_FILES` rows.

    `base_url` is an `https:` or `file:` URL. A failed request produces a row with null content instead of failing the
    job. Responses are materialized, so downstream stages see the same data even after executor loss.
    """
    num_partitions = ids_df.sparkSession.sparkContext.defaultParallelism
    fetch = partial(
        _fetch_one,
        kind=kind,
        base_url=base_url.rstrip("/"),
        timeout_seconds=timeout_seconds,
    )
    schema = to_arrow_schema(LANDING_FILES)

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_FILES_IN_MEMORY):
                    source_ids = (
                        batch.column(0).slice(start, _MAX_FILES_IN_MEMORY).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch, source_ids)), schema
                    )

    return materialize(
        ids_df.dropna()
        .distinct()
        .repartition(num_partitions)
        .mapInArrow(fetch_batches, LANDING_FILES)
    )


def _fetch_one(
    source_id: str, kind: str, base_url: str, timeout_seconds: float
) -> dict:
    path = f"{kind}/{urllib.parse.quote(source_id, safe='')}.parquet"
    # Reject IDs containing a slash to prevent path traversal, because `file:` URLs are unquoted when opened.
    status, content = (
        (http.HTTPStatus.NOT_FOUND, None)
        if "/" in source_id
        else _http_get(base_url, path, timeout_seconds)
    )
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    return {
        "path": path,
        "kind": kind,
        "http_status": status,
        "fetched_at": fetched_at,
        "content": content,
    }


def _http_get(
    base_url: str, path: str, timeout_seconds: float
) -> tuple[int | None, bytes | None]:
    """Return the response status and body. The status is None if the source did not respond."""
    try:
        with urllib.request.urlopen(
            f"{base_url}/{path}", timeout=timeout_seconds
        ) as response:
            return response.status or http.HTTPStatus.OK, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except urllib.error.URLError as error:
        return (
            http.HTTPStatus.NOT_FOUND
            if isinstance(error.reason, FileNotFoundError)
            else None
        ), None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None
