"""WARC round-trip tests, reading with both the library and plain gzip. All pages are synthetic."""

import gzip
import hashlib
import io
import os

import pyarrow as pa
import pytest

from ruckmart.llm import queries
from ruckmart.llm.warc import (
    ArchiveConfig,
    describe_payloads,
    read_archives,
    write_archives,
)
from ruckmart.llm.warc_records import build_compressed_record, read_records
from tests.comparing import rows
from tests.llm.corpora import generate_text, table


def make_pages_df(spark, pages):
    return table(spark, pages, page_id=pa.int64(), url=pa.string(), html=pa.string())


def get_size_and_digest(html):
    return len(html.encode()), hashlib.sha256(html.encode()).hexdigest()


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    large = "é" * 50
    small = "x" * 99
    huge = generate_text(0, 400_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    pages = [
        (5, "http://z", large),
        (5, "http://z", large),
        (7, "http://a", large),
        (None, None, large),
    ]
    pages += [
        (1, "http://a b\r\nX: é", small),
        (2, "", small),
        (3, "u", None),
        (4, "u", embedded_header),
        (-6, "u", huge),
    ]
    write_archives(make_pages_df(spark, pages), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    assert rows(describe_payloads(records_df)) == [
        (None, *get_size_and_digest(large), "revisit", 5),
        (-6, *get_size_and_digest(huge), "response", None),
        (1, *get_size_and_digest(small), "response", None),
        (2, *get_size_and_digest(small), "response", None),
        (3, *get_size_and_digest(""), "response", None),
        (4, *get_size_and_digest(embedded_header), "response", None),
        (5, *get_size_and_digest(large), "response", None),
        (5, *get_size_and_digest(large), "response", None),
        (7, *get_size_and_digest(large), "revisit", 5),
    ]
    urls = dict(rows(records_df, "record_id", "url"))
    assert len(urls) == len(pages) and {
        "about:blank",
        "http://a%20b%0D%0AX:%20%C3%A9",
    } <= set(urls.values())


def test_files_are_sorted_size_limited_and_reproducible_after_interrupted_run(
    spark, tmp_path
):
    pages = [
        (
            page_id,
            f"http://hot.example/{page_id * 37 % 50}",
            generate_text(page_id % 200, 99),
        )
        for page_id in range(300)
    ]
    config = ArchiveConfig(shard_bytes=60_000, file_bytes=20_000)
    first_dir = tmp_path / "first"
    retry_dir = tmp_path / "second"
    manifest = sorted(
        write_archives(make_pages_df(spark, pages), str(first_dir), config).collect()
    )
    assert len(manifest) > len({entry.file.split("-")[1] for entry in manifest}) > 1
    contents = [(first_dir / entry.file).read_bytes() for entry in manifest]
    assert [entry.sha256 for entry in manifest] == [
        hashlib.sha256(content).hexdigest() for content in contents
    ]
    assert max(map(len, contents)) <= 20_000
    targets = [
        line
        for line in gzip.decompress(b"".join(contents)).split(b"\r\n")
        if line.startswith(b"WARC-Target")
    ]
    assert len(targets) == 300 and targets == sorted(targets)

    retry_dir.mkdir()
    for stale_file in (manifest[0].file, "pages-999999-00000.warc.gz"):
        (retry_dir / stale_file).write_bytes(b"left by a stopped run")
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(retry_dir))
    reordered_df = make_pages_df(spark, pages[::-1]).repartition(4)
    assert (
        sorted(write_archives(reordered_df, retry_dir.as_uri(), config).collect())
        == manifest
    )
    assert [(retry_dir / entry.file).read_bytes() for entry in manifest] == contents
    assert read_archives(spark, str(retry_dir)).count() == 300 and not list(
        retry_dir.glob(".*.open")
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, pages), str(retry_dir))


def test_truncated_or_corrupt_record_raises():
    record = build_compressed_record({"WARC-Type": "resource"}, b"block")
    assert [parsed.offset for parsed in read_records(io.BytesIO(record * 2))] == [
        0,
        len(record),
    ]
    for corrupt_record in (
        record[:-3],
        gzip.compress(gzip.decompress(record).replace(b"block", b"clock")),
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert describe_payloads(read_archives(spark, str(tmp_path))).collect() == []


def test_sample_pages_round_trip(spark, sample_folder):
    expected = rows(
        queries.read_table(spark, sample_folder, "pages"), "page_id", "html"
    )
    actual = rows(
        queries.archived_pages(spark, sample_folder),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [
        (page_id, *get_size_and_digest(html)) for page_id, html in expected
    ]


def test_executors_and_driver_resolve_relative_paths_consistently(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "my archives")
    write_archives(make_pages_df(spark, [(1, "http://a", "<p>")]), relative_path)
    assert len(list((tmp_path / "my archives").glob("*.warc.gz"))) == 1
    assert rows(read_archives(spark, relative_path), "page_id", "url") == [
        (1, "http://a")
    ]
