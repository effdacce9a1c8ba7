"""Write web pages to sorted, deduplicated WARC archives, and read them back.

Records are range-partitioned and sorted by URL, and each task rolls its shard into files of bounded compressed size.
Headers are derived from the page itself, so the output is byte-for-byte deterministic. Each file is written under a
temporary name and renamed on completion, and task retries are idempotent. The manifest has one line per file and is
written last, in the same way. It acts as the commit: readers only read the files that it lists.

Executors access the folder through PyArrow, so it must be on a file system that PyArrow supports. A path without a
scheme resolves to the session's default file system, as it does for Spark's own writers.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ruckmart.llm.batches import SLICE_BYTES, Batches, slice_batches, use_small_batches
from ruckmart.llm.steps import RangeShards, materialize_and_clean_shuffle
from ruckmart.llm.warc_records import (
    REVISIT_PROFILE,
    build_compressed_record,
    build_http_header,
    read_records,
    record_id,
    target_uri,
)
from ruckmart.operators.joins import lookup
from ruckmart.runtime import release_materialized
from ruckmart.sources.files import Folder

MANIFEST = "manifest.jsonl"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "records": pa.int64(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "payload": pa.binary(),
    }
)
_PAGE_KEY = ("url", "number", "digest")


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    `date` applies to every record, because pages have no timestamp. Payloads under `min_revisit_bytes` are never
    deduplicated. Each shard holds about `shard_bytes` of payload. Only a single-page file can exceed `file_bytes`.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    shard_bytes: int = 24 << 20
    file_bytes: int = 1 << 30


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path.

    Hadoop paths are not percent-encoded and use their own S3 schemes.
    """
    scheme, path = folder.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(path, safe='/:@')}"
    )


def _build_page_records(rows: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    """Yield each page's URI and record. A row with `original` set marks later pages with the same key as revisits."""
    for key, group in groupby(rows, itemgetter(*_PAGE_KEY)):
        original, copy_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": record_id(*key, next(copy_counter)),
                "WARC-Date": date,
                "WARC-Target-URI": target_uri(row["url"]),
                "WARC-Payload-Digest": f"sha256:{row['digest']}",
                "Page-ID": row["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            if original:
                fields["WARC-Profile"] = REVISIT_PROFILE
                fields["WARC-Refers-To"] = record_id(
                    original["url"], original["number"], row["digest"], 0
                )
                fields["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
                fields["WARC-Refers-To-Date"] = date
            block = build_http_header(len(row["payload"])) + (
                b"" if original else row["payload"]
            )
            yield fields["WARC-Target-URI"], build_compressed_record(fields, block)


class _ArchiveFile:
    """Writer for one WARC file, starting with a `warcinfo` record. Writes to a temporary path and renames on success."""

    def __init__(self, folder: str, name: str, date: str) -> None:
        self._system, path = _resolve_file_system(folder)
        self._system.create_dir(path)
        self._draft = f"{path}/.{name}.{uuid.uuid4().hex}.open"
        self._target = f"{path}/{name}"
        self._stream = self._system.open_output_stream(self._draft, None, SLICE_BYTES)
        self._digest = hashlib.sha256()
        self.entry = {"file": name, "bytes": 0, "records": 0}
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        warcinfo = b"software: ruckmart\r\nformat: WARC File Format 1.1\r\n"
        self._write(
            build_compressed_record(
                {**fields, "Content-Type": "application/warc-fields"}, warcinfo
            )
        )

    def _write(self, record: bytes) -> None:
        self._stream.write(record)
        self._digest.update(record)
        self.entry["bytes"] += len(record)

    def add(self, uri: str, record: bytes) -> None:
        self._write(record)
        self.entry.setdefault("first_url", uri)
        self.entry.update(last_url=uri, records=self.entry["records"] + 1)

    def __enter__(self) -> "_ArchiveFile":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type:
            self._system.delete_file(self._draft)
        else:
            self._system.move(self._draft, self._target)
            self.entry["sha256"] = self._digest.hexdigest()


def _write_shard(
    batches: Batches, folder: str, prefix: str, rules: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for shard, pages in groupby(rows, itemgetter("shard")):
        records = _build_page_records(pages, rules.date)
        file_counter = count()
        pending = next(records, None)
        while pending:
            with _ArchiveFile(
                folder,
                f"{prefix}-{shard:06}-{next(file_counter):05}.warc.gz",
                rules.date,
            ) as file:
                file.add(*pending)
                while (pending := next(records, None)) and file.entry["bytes"] + len(
                    pending[1]
                ) <= rules.file_bytes:
                    file.add(*pending)
            yield pa.RecordBatch.from_pylist([file.entry], _MANIFEST_SCHEMA)


def _find_revisits(keys_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the keys of pages whose payload duplicates that of an `original` page with a smaller `number`."""
    candidates = keys_df.where(F.col("bytes") >= min_bytes)
    originals = candidates.groupBy("digest").agg(
        F.min(F.struct("number", "url")).alias("original")
    )
    duplicates = lookup(candidates, originals, ["digest"], "inner").where(
        F.col("number") != F.col("original.number")
    )
    return duplicates.select(*_PAGE_KEY, "original")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file: `file`, `bytes`, `sha256`, `records`, `first_url` and `last_url`."""
    if not Folder(spark, folder).exists(MANIFEST):
        raise FileNotFoundError(f"no archives were committed in {folder}")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST}"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    rules: ArchiveConfig = ArchiveConfig(),
    prefix: str = "pages",
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a shared folder, and return the manifest.

    Among pages with identical payloads, the one with the smallest id is a response and the rest are revisits of it. A
    null `html` becomes an empty payload, a null or empty URL becomes `about:blank`, and null ids sort last. Duplicate
    rows each get a record. Other columns are ignored. Empty input produces an empty manifest. Raises `FileExistsError`
    if the folder already has a manifest; a folder left by an interrupted run can be written to again.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).absolute()
    if Folder(spark, folder).exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds archives")
    use_small_batches(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(2**63 - 1)).alias("number"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    keys_df = materialize_and_clean_shuffle(
        pages.select(*_PAGE_KEY, F.length("payload").alias("bytes"))
    )
    weight = F.col("bytes") + F.length("url") + len(build_http_header(0))
    shards = RangeShards(
        keys_df.select("url", "number", weight.alias("weight")), rules.shard_bytes
    )

    # Union in revisit markers and sort each just before its page, so that payloads are shuffled only once.
    df = pages.unionByName(
        _find_revisits(keys_df, rules.min_revisit_bytes), allowMissingColumns=True
    )
    df = df.withColumn("shard", shards.column("url", "number")).repartitionById(
        shards.count, "shard"
    )
    df = df.sortWithinPartitions(*_PAGE_KEY, F.col("original").isNull())
    manifest = df.mapInArrow(
        lambda batches: _write_shard(batches, folder, prefix, rules),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    entries = sorted(manifest.collect())
    Folder(spark, folder).create_text(
        MANIFEST, "".join(f"{json.dumps(entry.asDict())}\n" for entry in entries)
    )
    release_materialized(keys_df)
    return read_manifest(spark, folder)


def _read_files(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        record_count = 0
        with fs.open_input_stream(
            f"{path}/{entry['file']}", None, SLICE_BYTES
        ) as stream:
            pages, buffered_bytes = [], 0
            for record in (
                record
                for record in read_records(stream)
                if record.fields["WARC-Type"] != "warcinfo"
            ):
                fields, record_count = record.fields, record_count + 1
                pages.append(
                    {
                        "page_id": (
                            int(fields["Page-ID"]) if "Page-ID" in fields else None
                        ),
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "record_id": fields["WARC-Record-ID"],
                        "refers_to_record": fields.get("WARC-Refers-To"),
                        "file": entry["file"],
                        "offset": record.offset,
                        "payload": (
                            record.payload
                            if fields["WARC-Type"] == "response"
                            else None
                        ),
                    }
                )
                if (buffered_bytes := buffered_bytes + len(record.block)) > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} records instead of {entry['records']}"
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page record from the committed files, with its `file` and `offset`. Revisits have a null `payload`.

    The job fails if a file is missing or corrupt, or if its record count differs from the manifest.
    """
    folder = Folder(spark, folder).absolute()
    manifest = read_manifest(spark, folder)
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        lambda batches: _read_files(batches, folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each record's payload. A revisit inherits them from the response it `refers_to`."""
    stat_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    stats_df = materialize_and_clean_shuffle(
        records.withColumns(stat_cols).drop("payload", "url", "file", "offset")
    )
    responses = stats_df.where(F.col("record_type") == "response")
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *stat_cols
    )
    revisits = stats_df.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to_record"
    )
    revisits = lookup(revisits, originals, {"refers_to_record": "record_id"})
    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return all_records.select("page_id", *stat_cols, "record_type", "refers_to")
