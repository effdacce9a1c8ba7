"""Tests for decoding landed files and loading the manually maintained reference CSV files."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ruckmart.jobs import ingest, queries, updates
from ruckmart.jobs.reference import (
    describe_columns,
    load_reference_tables,
    reference_files,
)
from ruckmart.schemas import FILE_SCHEMAS, REFERENCE_TABLES
from ruckmart.sources import conform, landing
from ruckmart.sources.reference_files import read_reference_file, write_reference_file
from tests.brute_force import parse_file_date, read_landed_rows, read_landed_file
from tests.building import (
    to_arrow_table,
    create_dataframes,
    make_landed_file,
    make_input_tables,
    to_parquet_bytes,
)
from tests.comparing import assert_tables_equal, by_key, rows


def make_landing_files_df(spark, *files):
    return create_dataframes(spark, {"landing_files": files})["landing_files"]


def test_records_status_for_every_file(spark, warehouse):
    # The error page and the corrupt files are synthetic.
    valid_bytes = to_parquet_bytes(
        pa.table({"match_id": ["m1", "m2"], "extra": [[1], [2]]})
    )
    files_df = make_landing_files_df(
        spark,
        make_landed_file("match/good", valid_bytes),
        make_landed_file("other/kind", valid_bytes),
        make_landed_file(
            "match/empty", pa.table({"match_id": pa.array([], pa.string())})
        ),
        make_landed_file("match/refused", valid_bytes, http_status=404),
        make_landed_file("match/timed out", None, http_status=None),
        make_landed_file("match/no content", None),
        make_landed_file("match/error page", b"<html>Try again</html>"),
        make_landed_file("match/cut off", valid_bytes[:-20]),
        make_landed_file(
            "match/damaged inside", valid_bytes[:4] + bytes(40) + valid_bytes[44:]
        ),
    )
    assert by_key(
        ingest.record_file_statuses(files_df, warehouse),
        "path",
        "status",
        "row_count",
        "column_count",
    ) == {
        "match/good": ("ok", 2, 2),
        "other/kind": ("ok", 2, 2),
        "match/empty": ("empty", 0, 1),
        **{
            f"match/{name}": ("missing", None, None)
            for name in ("refused", "timed out")
        },
        **{
            f"match/{name}": ("unreadable", None, None)
            for name in ("no content", "error page", "cut off", "damaged inside")
        },
    }
    assert rows(
        ingest.ingest_files(files_df, "match", warehouse), "path", "match_id"
    ) == [("match/good", "m1")]
    assert warehouse["match_file_status"].count() == 8


def test_casts_numbers_to_declared_type_or_null(spark, warehouse):
    cases = {
        "doubles": (pa.array([3.0, 2.5, math.nan]), [3, None, None], [3, 2.5, None]),
        "huge": (pa.array([math.inf, 2.0**63]), [None, None], [math.inf, 2.0**63]),
        "floats": (pa.array([1.0, 0.5], pa.float32()), [1, None], [1, 0.5]),
        "narrow": (pa.array([7, None], pa.int32()), [7, None], [7, None]),
        "wide": (pa.array([2**53 + 1, 2**60]), [2**53 + 1, 2**60], [None, 2.0**60]),
        "unsigned": (pa.array([2**64 - 1, 4], pa.uint64()), [None, 4], [None, 4]),
        "decimals": (pa.array([Decimal("2.0"), Decimal("2.5")]), [2, None], [2, 2.5]),
        "text": (
            pa.array(["12", "0.1", "many", "nan"]),
            [12, None, None, None],
            [12, 0.1, None, None],
        ),
        "nulls": (pa.nulls(1), [None], [None]),
        "nested": (pa.array([[1]]), [None], [None]),
    }
    files = [
        make_landed_file(
            f"team/{name}",
            pa.table({"possession": column, "path": column, "tries": column}),
        )
        for name, (column, _, _) in cases.items()
    ]
    ingested_df = ingest.ingest_files(
        make_landing_files_df(spark, *files), "team", warehouse
    )
    assert rows(ingested_df, "path", "file_row", "tries", "possession") == [
        (f"team/{name}", row_index, long_value, double_value)
        for name, (_, expected_longs, expected_doubles) in sorted(cases.items())
        for row_index, (long_value, double_value) in enumerate(
            zip(expected_longs, expected_doubles)
        )
    ]


def test_preserves_squads_and_strings_across_arrow_encodings(spark, warehouse):
    squads = [["b", None, "b"], [], None]
    table = pa.table(
        {
            "players": pa.array(squads, pa.large_list(pa.large_string())),
            "team_id": pa.array([" 00412e57", "", None]).dictionary_encode(),
        }
    )
    ingested_df = ingest.ingest_files(
        make_landing_files_df(spark, make_landed_file("team/t", table)),
        "team",
        warehouse,
    )
    assert rows(ingested_df, "file_row", "team_id", "players") == list(
        zip(range(3), [" 00412e57", "", None], squads)
    )


@pytest.mark.parametrize(
    ("column", "target", "expected"),
    [
        (
            pa.array([3.0, 2.5, None, -(2.0**63), 2.0**63]),
            pa.int64(),
            [3, None, None, -(2**63), None],
        ),
        (pa.array([1, 2**53 + 1, 2**63 - 1]), pa.float64(), [1.0, None, None]),
        (pa.array(["é", None], pa.large_string()), pa.string(), ["é", None]),
        (pa.array(["a", None, "a"]).dictionary_encode(), pa.string(), ["a", None, "a"]),
        (
            pa.array([datetime(1969, 9, 28, 1, 2, 3, 999), None]),
            pa.string(),
            ["1969-09-28 01:02:03", None],
        ),
        (pa.array([date(2025, 9, 28)]), pa.string(), ["2025-09-28"]),
        (pa.array([20250928, None]), pa.string(), ["20250928", None]),
        (pa.array([20250928.0, 0.5]), pa.string(), ["20250928", "0.5"]),
        (
            pa.array([["p"], None, []], pa.large_list(pa.large_string())),
            pa.list_(pa.string()),
            [["p"], None, []],
        ),
    ],
)
def test_conforms_common_schema_drift_without_per_value_fallback(
    monkeypatch, column, target, expected
):
    monkeypatch.delattr(conform, "_fit_value")
    assert (
        conform.conform(pa.table({"value": column}), pa.schema({"value": target}))[
            0
        ].to_pylist()
        == expected
    )


def test_concatenates_files_without_dictionary_index_overflow(spark, warehouse):
    dictionary_type = pa.dictionary(pa.int8(), pa.string())
    ids_per_file = [[f"{file} {row}" for row in range(100)] for file in range(40)]
    files = [
        make_landed_file(
            f"team/{ids[0]}", pa.table({"match_id": pa.array(ids, dictionary_type)})
        )
        for ids in ids_per_file
    ]
    assert (
        ingest.ingest_files(make_landing_files_df(spark, *files), "team", warehouse)
        .select("match_id")
        .distinct()
        .count()
        == 4000
    )


def test_corrupt_files_do_not_fail_the_job(spark, warehouse):
    # Corrupt each byte of a valid file in turn.
    valid_bytes = to_parquet_bytes(
        pa.table(
            {"match_id": ["m1", "é"], "players": [["p"], None], "tries": [1.0, None]}
        )
    )
    corrupted = [
        valid_bytes[:i] + bytes([byte ^ 0x91]) + valid_bytes[i + 1 :]
        for i, byte in enumerate(valid_bytes)
    ]
    files_df = make_landing_files_df(
        spark,
        *(
            make_landed_file(f"team/{i}", content)
            for i, content in enumerate(corrupted)
        ),
    )
    ingested_rows = rows(ingest.ingest_files(files_df, "team", warehouse))
    assert rows(
        warehouse["team_file_status"].selectExpr("count(*)", "sum(row_count)")
    ) == [(len(valid_bytes), len(ingested_rows))]


def test_parses_match_date_from_timestamp_or_number(spark, warehouse):
    day = date(2025, 9, 28)
    cases = {
        "timestamp": (pa.array([datetime(2025, 9, 28, 23, 59, 59, 999)]), day),
        "nanoseconds": (pa.array([1_759_060_800_000_000_001], pa.timestamp("ns")), day),
        "zoned": (
            pa.array(
                [datetime(2025, 9, 28, 23, tzinfo=UTC)], pa.timestamp("s", "Asia/Tokyo")
            ),
            day,
        ),
        "number": (pa.array([20250928]), day),
        "double": (pa.array([20250928.0]), day),
        "impossible": (pa.array([20250230]), None),
        "beyond the calendar": (pa.array([2**62], pa.timestamp("us")), None),
    }
    files = [
        make_landed_file(f"match/{name}", pa.table({"date": column}))
        for name, (column, _) in cases.items()
    ]
    ingested_df = ingest.ingest_files(
        make_landing_files_df(spark, *files), "match", warehouse
    )
    assert by_key(ingested_df, "path", "file_date") == {
        f"match/{name}": expected for name, (_, expected) in cases.items()
    }


def test_preserves_row_positions_in_file_larger_than_a_batch(spark, warehouse):
    files_df = make_landing_files_df(
        spark, make_landed_file("player/large", pa.table({"carries": range(150_000)}))
    )
    ingested_df = ingest.ingest_files(files_df, "player", warehouse)
    assert rows(
        ingested_df.selectExpr(
            "count(DISTINCT file_row)", "count_if(file_row = carries)"
        )
    ) == [(150_000, 150_000)]


def test_limits_task_input_batches_to_a_few_megabytes(spark, monkeypatch):
    def report_batch_bytes(batches, declared, records):
        for batch in batches:
            sizes = pa.table(batch).append_column(
                "row_count", pa.array([batch.nbytes] * len(batch))
            )
            yield pa.RecordBatch.from_pylist(
                sizes.drop_columns("content").to_pylist(), records
            )

    monkeypatch.setattr(landing, "_decode_batches", report_batch_bytes)
    # The file contents are synthetic.
    files_df = make_landing_files_df(
        spark.newSession(),
        *(make_landed_file(f"player/{i}", None) for i in range(1000)),
    )
    files_df = files_df.withColumn("content", F.expr("binary(rpad(path, 100000, '.'))"))
    assert (
        100_000
        < landing.decode_files(files_df).agg(F.max("row_count")).first()[0]
        < 3_000_000
    )


def decoded_match_ids(spark, kind, file_count):
    """Decode `file_count` single-row files and return the match IDs in each output batch."""
    files = [
        make_landed_file(f"{kind}/{i}", pa.table({"match_id": [str(i)]}))
        for i in range(file_count)
    ]
    schemas = map(
        to_arrow_schema,
        (
            FILE_SCHEMAS[kind],
            ingest.decode_kind(make_landing_files_df(spark), kind).schema,
        ),
    )
    batches = landing._decode_batches(
        to_arrow_table("landing_files", files).to_batches(), *schemas
    )
    return [batch["match_id"].drop_null().to_pylist() for batch in batches]


def test_decodes_small_player_files_in_bounded_batches(spark):
    batches = decoded_match_ids(spark, "player", 700)
    assert max(map(len, batches)) <= 256 and sum(batches, []) == list(
        map(str, range(700))
    )


def test_decodes_match_files_in_bounded_batches_and_merges_all(spark, warehouse):
    assert max(map(len, decoded_match_ids(spark, "match", 700))) <= 256
    files = [
        make_landed_file(f"match/{i}", pa.table({"match_id": [str(i)]}))
        for i in range(3000)
    ]
    updates.store_current_matches(
        create_dataframes(spark, {"match_details": []})["match_details"], warehouse
    )
    merged_df = updates.merge_matches(
        updates.incoming_matches(make_landing_files_df(spark, *files)), warehouse
    )
    assert by_key(merged_df, "match_id", "action") == dict.fromkeys(
        map(str, range(3000)), "inserted"
    )


def test_file_statuses_match_brute_force_read(spark, sample_folder):
    expected = {}
    for file in pq.read_table(f"{sample_folder}/landing_files.parquet").to_pylist():
        table = read_landed_file(file)
        failure_status = "unreadable" if file["http_status"] == 200 else "missing"
        if table is None:
            expected[file["path"]] = (failure_status, None, None)
        else:
            expected[file["path"]] = ("ok" if len(table) else "empty", *table.shape)
    status_df = queries.ingest_file_status(spark, sample_folder)
    assert by_key(status_df, "path", "status", "row_count", "column_count") == expected


@pytest.mark.parametrize("kind", FILE_SCHEMAS)
def test_ingested_rows_match_brute_force_read(spark, sample_folder, kind):
    expected = read_landed_rows(sample_folder, kind, FILE_SCHEMAS[kind])
    if kind == "match":
        expected = [
            row | {"file_date": parse_file_date(row["date"])}
            for row in expected
            if row["file_row"] == 0
        ]
    actual = getattr(queries, f"ingest_{kind}_files")(spark, sample_folder).toArrow()
    assert_tables_equal(actual, pa.Table.from_pylist(expected, actual.schema))


def test_reference_values_round_trip_through_csv(spark, warehouse, tmp_path):
    texts = [
        "",
        None,
        " ",
        " outer ",
        'say "so", please',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#1",
        "\t",
    ]
    texts += ["N/A", "null", "NaN", "007", "123456e5", "25_26", "Zoé 🏉"]
    numbers = [0.1 + 0.2, -0.0, 1e-300, math.nan, math.inf, -math.inf, None]
    tables = make_input_tables(
        ref_team=[
            {"team_id": f"t{n}", "team_name": text, "source_team_id": text}
            for n, text in enumerate(texts)
        ],
        ref_team_name_mapping=[
            {"source_team_name": text} for text in texts if text is not None
        ],
        ref_stadium=[
            {"stadium_id": f"s{n}", "latitude": value, "capacity": 2**62}
            for n, value in enumerate(numbers)
        ],
        ref_rounds=[{"round_id": 1, "start_date": date(2025, 1, 31)}],
    )
    originals = create_dataframes(
        spark, {name: tables[name] for name in REFERENCE_TABLES}
    )
    for name, df in originals.items():
        write_reference_file(df, str(tmp_path), name)
    loaded = load_reference_tables(reference_files(spark, str(tmp_path)), warehouse)
    for name, df in originals.items():
        assert_tables_equal(loaded[name], df)

    column_stats = {row[:2]: row[2:] for row in rows(describe_columns(loaded))}
    assert column_stats["ref_team", "team_name"] == (
        len(texts),
        1,
        len(texts) - 1,
        sum(len(text or "") for text in texts),
    )
    assert column_stats["ref_stadium", "latitude"] == (7, 1, 6, None)
    assert column_stats["ref_match_home_team_override", "match_id"] == (0, 0, 0, 0)


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    csv_bytes = 'venue_id,team_id\r\n00412e57,a\r\nv2,\r\nv3,""\r\n'.encode("utf-8-sig")
    (tmp_path / "ref_venue_team_mapping.csv").write_bytes(csv_bytes)
    venues_df = read_reference_file(spark, str(tmp_path), "ref_venue_team_mapping")
    assert rows(venues_df) == [("00412e57", "a"), ("v2", None), ("v3", "")]


@pytest.mark.parametrize(
    "text",
    [
        "round_id,season,competition,round_type,start_date,end_date\n1.5,s,c,t,2025-01-01,2025-01-02",
        "round_id,season,competition,round_type,start_date,end_date\n1,s,c,t,2025-02-30,2025-03-02",
        "round_id,season,competition,round_type,start_date,end_date\n1,s,c,t,2025-01-01",
        "round_id,competition,season,round_type,start_date,end_date\n1,c,s,t,2025-01-01,2025-01-02",
    ],
)
def test_rejects_csv_that_does_not_match_schema(spark, warehouse, tmp_path, text):
    # These malformed files are synthetic.
    (tmp_path / "ref_rounds.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.replace(
            "ref_rounds", read_reference_file(spark, str(tmp_path), "ref_rounds")
        )
    assert "ref_rounds" not in warehouse
