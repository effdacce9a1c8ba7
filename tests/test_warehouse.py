"""Tests that warehouse table writes are atomic."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ruckmart.sources import warehouse as storage
from ruckmart.sources.warehouse import Warehouse
from tests.comparing import rows


@pytest.fixture
def table(spark):
    def make_df(*pairs):
        columns = [
            pa.array([pair[index] for pair in pairs], pa.int64()) for index in (0, 1)
        ]
        return spark.createDataFrame(
            pa.table(columns, names=["key", "value"])
        ).coalesce(1)

    return make_df


def test_table_can_be_overwritten_from_itself(spark, warehouse, table):
    original_df = warehouse.replace("t", table((1, 10)))
    warehouse.replace("t", warehouse["t"].withColumn("value", F.col("value") + 1))
    assert rows(Warehouse(spark, warehouse.root)["t"]) == [(1, 11)]
    assert rows(original_df) == [(1, 10)]


def test_unknown_table_raises_key_error(warehouse):
    assert "t" not in warehouse and not list(warehouse)
    with pytest.raises(KeyError):
        warehouse["t"]


def test_failed_write_leaves_all_tables_unchanged(warehouse, table):
    warehouse.replace_all({"sound": table((1, 1)), "broken": table((1, 1))})
    failing_df = table((2, 2)).withColumn(
        "value", F.raise_error(F.lit("made to fail")).cast("long")
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace_all({"sound": table((2, 2)), "broken": failing_df})
    assert rows(warehouse["sound"]) == rows(warehouse["broken"]) == [(1, 1)]


def test_uncommitted_files_are_never_read(warehouse, table, stop_at_commit):
    warehouse.replace("t", table((1, 1)))
    stop_at_commit("t")
    with pytest.raises(InterruptedError):
        warehouse.upsert("t", table((1, 2)), ["key"])
    assert rows(warehouse["t"]) == [(1, 1)]
    [orphan_dir] = warehouse.unused_folders("t")
    assert Path(orphan_dir).is_dir() and not any(
        orphan_dir in file for file in warehouse["t"].inputFiles()
    )


def test_empty_result_overwrites_table_unless_keep_if_empty(warehouse, table):
    warehouse.replace("t", table((1, 1)))
    stored_tables = warehouse.replace_all(
        {"t": table(), "new": table()}, keep_if_empty=True
    )
    assert (
        rows(stored_tables["t"]) == rows(warehouse["t"]) == [(1, 1)]
        and rows(warehouse["new"]) == []
    )
    assert rows(warehouse.replace("t", table())) == []


@pytest.mark.parametrize("patch_share", [0, 1000])
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    warehouse, table, monkeypatch, patch_share
):
    monkeypatch.setattr(storage, "MAX_PATCH_SHARE", patch_share)
    monkeypatch.setattr(storage, "MAX_PATCHES", 3)
    rng, keys, expected = random.Random(1), [None, *range(6)], {}
    for step in range(10):
        updates = {key: [step] * rng.randint(1, 2) for key in rng.sample(keys, 3)}
        deleted_keys = rng.sample(keys, 2)
        updates_df = table(
            *((key, value) for key, values in updates.items() for value in values)
        )
        upserted_df = warehouse.upsert(
            "t", updates_df, ["key"], deleted=table(*((key, 0) for key in deleted_keys))
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        assert rows(upserted_df) == rows(updates_df)
        assert rows(warehouse["t"]) == rows(
            table(*((key, value) for key in expected for value in expected[key]))
        )


def test_upsert_rejects_mismatched_columns_or_key(warehouse, table):
    warehouse.replace("t", table((1, 1)))
    with pytest.raises(ValueError, match="columns"):
        warehouse.upsert("t", table((1, 2)).drop("value"), ["key"])
    warehouse.upsert("t", table((1, 2)), ["key"])
    with pytest.raises(ValueError, match="upserted by"):
        warehouse.upsert("t", table((1, 2)), ["value"])


def test_partition_can_be_overwritten_or_truncated_independently(warehouse, table):
    warehouse.replace_parts("t", table((1, 10), (2, 20), (3, 30)), "key")
    original_files = warehouse.read_part("t", 1).inputFiles()
    assert rows(
        warehouse.replace_parts("t", table((1, 11), (2, 21)), "key", only=[2, 3])
    ) == [(1, 10), (2, 21)]
    assert warehouse.read_part("t", 1).inputFiles() == original_files
    assert (
        rows(warehouse.read_part("t", 2)) == [(2, 21)]
        and rows(warehouse.read_part("t", 3)) == []
    )


def test_tables_can_be_queried_in_sql(spark, warehouse, table):
    warehouse.replace("stored_pairs", table((1, 10)))
    warehouse.publish_views()
    assert rows(spark.sql("SELECT value FROM stored_pairs")) == [(10,)]


@pytest.mark.parametrize("max_patches", [1, 8])
def test_upserts_appear_in_partition_reads_and_survive_other_partition_overwrites(
    warehouse, table, monkeypatch, max_patches
):
    monkeypatch.setattr(storage, "MAX_PATCHES", max_patches)
    warehouse.replace_parts("t", table((1, 10), (2, 20), (3, 30), (4, 40)), "key")
    original_files = set(warehouse.read_part("t", 4).inputFiles())
    warehouse.upsert("t", table((1, 11)), ["key"], deleted=table((3, 0)))
    warehouse.upsert("t", table((5, 50)), ["key"])
    assert rows(warehouse.read_part("t", 1, 3)) == [(1, 11)] and rows(
        warehouse.read_part("t", 5)
    ) == [(5, 50)]
    assert rows(warehouse.replace_parts("t", table((2, 22)), "key", only=[2])) == [
        (1, 11),
        (2, 22),
        (4, 40),
        (5, 50),
    ]
    assert set(warehouse.read_part("t", 4).inputFiles()) == original_files


def test_unpartitioned_table_rejects_partition_reads_and_overwrites(warehouse, table):
    warehouse.replace("t", table((1, 10)))
    with pytest.raises(ValueError, match="not divided"):
        warehouse.read_part("t", 1)
    with pytest.raises(ValueError, match="not divided"):
        warehouse.replace_parts("t", table((2, 20)), "key", only=[2])
