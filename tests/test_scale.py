"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ruckmart import runtime
from ruckmart.analytics import queries as analytics
from ruckmart.analytics.squads import squad_changes
from ruckmart.learning.ratings import adjusted_ratings
from ruckmart.operators.components import find_component_roots
from ruckmart.operators.cooccurrence import (
    frequent_pairs,
    large_group_candidates,
    generate_pairs_by_block,
)
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.neighbours import salt_cells
from ruckmart.operators.ranking import add_rank_counts
from ruckmart.operators.rows import distinct_rows
from ruckmart.operators.sequences import find_runs, with_previous
from ruckmart.operators.similarity import signature_matches
from ruckmart.plans.completion import complete_team_stats
from ruckmart.plans.models import MARTS, LazyModels, Models
from ruckmart.plans.players import PLAYER_FACT_MEASURES, fact_player_match
from ruckmart.sources.files import Folder
from ruckmart.statements import statement
from tests.building import make_appearance, write_source_files, make_input_tables, match
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(set_conf):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("name", [*MARTS, "fact_player_match", "club_results"])
def test_model_plans_avoid_broadcasts_python_udfs_and_single_partitions(
    spark, sample_folder, plan_of, nothing_is_small, name
):
    plan = plan_of(LazyModels.from_folder(spark, sample_folder)[name])
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_results_are_the_same_without_broadcasts(
    spark, scrambled_folder, nothing_is_small, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "13")
    assert_tables_equal(
        analytics.league_table(spark, scrambled_folder),
        run_sql(statement("league_table"), scrambled_folder),
    )


def test_points_scan_team_stats_once_with_column_pruning(spark, sample_folder, plan_of):
    plan = plan_of(Models.from_folder(spark, sample_folder).team_match_points)
    [scan] = [line for line in plan.splitlines() if "team_stats.parquet" in line]
    assert "penalty_goals" in scan and "players" not in scan and "carries" not in scan


def test_player_dimension_reads_five_columns_in_one_scan(spark, sample_folder, plan_of):
    plan = plan_of(Models.from_folder(spark, sample_folder).dim_player)
    [scan] = [line for line in plan.splitlines() if "player_stats.parquet" in line]
    assert "IsNotNull(position)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert scanned_columns == ["player_id", "name", "team_id", "position", "game_date"]


def test_partial_deduplication_runs_before_shuffle(spark, sample_folder, plan_of):
    models = Models.from_folder(spark, sample_folder)
    for model in (models.kept_matches, models.current_team_stats):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(model)
        )


@pytest.mark.parametrize("join", [lookup, keep_matching])
def test_skewed_key_is_split_when_joined_to_its_own_aggregate(
    spark, plan_of, nothing_is_small, set_conf, join
):
    set_conf("spark.sql.shuffle.partitions", "64")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    result_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.sum(F.hash("*"))
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(
            df, ["key"], ["id"], F.floor(F.col("id") / 200), ["id"], 2
        ),
        lambda df: find_runs(df, ["key"], ["id"], "parity", F.floor(F.col("id") / 200)),
        lambda df: add_rank_counts(df, ["key"], [F.col("id")]),
    ],
    ids=["look-back", "runs", "rank"],
)
def test_single_large_group_is_distributed_across_partitions(
    spark, nothing_is_small, set_conf, operator
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = runtime.materialize(
        spark.range(40_000).selectExpr("'hot' AS key", "id", "id % 2 AS parity")
    )
    partition_ids = (
        operator(skewed_df).withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    assert (
        len(partition_ids) == 40_000
        and max(Counter(partition_ids.to_pylist()).values()) < 10_000
    )


@pytest.mark.parametrize("hot_rows", [0, 30_000])
def test_player_fact_aggregation_reuses_join_partitioning_unless_skewed(
    spark, plan_of, nothing_is_small, set_conf, hot_rows
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    players_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"string(if(id < {hot_rows}, 0, id div 30)) AS match_id",
        "string(id div 2) AS player_id",
        "'home' AS team_id",
        "string(id div 2) AS position",
        *(f"1 AS {name}" for name in PLAYER_FACT_MEASURES),
    )
    team_exprs = (
        f"'{side}' AS {side}_{name}"
        for side in ("home", "away")
        for name in ("team_id", "slug")
    )
    fixtures_df = spark.range(2000).selectExpr(
        "string(id) AS match_id", "timestamp_seconds(id) AS date", *team_exprs
    )
    positions_df = spark.range(9).selectExpr(
        "id AS position_id", "string(id) AS position", "'Backs' AS position_group"
    )
    totals_df = fact_player_match(players_df, fixtures_df, positions_df).agg(
        F.count("*"), F.sum("tries")
    )
    assert tuple(totals_df.collect()[0]) == (30_000, 30_000)

    post_join_plan, join_node = re.match(
        r"(?s)(.*?)(\w+Join[^\n]*)", plan_of(totals_df)
    ).groups()
    assert (
        ("skew=true" in join_node)
        == ("Exchange hashpartitioning" in post_join_plan)
        == bool(hot_rows)
    )


@pytest.mark.parametrize("hot_rows", [0, 12_000])
def test_imputation_shuffles_projected_player_rows_once_unless_skewed(
    spark, tmp_path, plan_of, nothing_is_small, set_conf, hot_rows
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.debug.maxToStringFields", "1000")
    models = Models.from_folder(
        spark,
        write_source_files(tmp_path, make_input_tables(match_details=[match("m1")])),
    )
    appearances_df = spark.range(0, 20_000, 1, 8).selectExpr(
        f"if(id < {hot_rows + 10}, 'm1', string(id div 20)) AS match_id",
        "'id_A' AS team_id",
        "string(id div 2) AS player_id",
        "1L AS tries",
    )
    players_df = runtime.materialize(
        models.stg_player_stats.unionByName(appearances_df, allowMissingColumns=True)
    )
    imputed_df = complete_team_stats(
        models.fixture_records, models.current_team_stats, players_df
    )
    assert {row.side: row.tries for row in imputed_df.collect()} == {
        "home": hot_rows // 2 + 5,
        "away": None,
    }

    plan = plan_of(imputed_df).split("== Initial Plan ==")[0]
    assert re.search(
        r"Exchange hashpartitioning\(match_id.*\n.*Project .*AS fingerprint_1", plan
    )
    assert (
        ("skew=true" in plan)
        == bool(re.search("Exchange hashpartitioning.*fingerprint_1", plan))
        == bool(hot_rows)
    )


def largest_partition_fraction(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_squad_changes_avoids_skew_for_single_team_with_distinct_kickoff_times(
    spark, nothing_is_small, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    matches_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS match_id", "timestamp_seconds(3600 * id) AS date"
    )
    changes_df = squad_changes(
        matches_df.selectExpr("match_id", "'hot' AS team_id", "array('p') AS players"),
        matches_df,
    )
    result = changes_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert (
        result["retained"].null_count == 1
        and max(Counter(result["task"].to_pylist()).values()) < 8000
    )


def test_salting_splits_probes_of_skewed_cell(spark):
    probes_df = spark.range(9000).selectExpr(
        "id AS site", "if(id < 8990, 'sparse', 'other') AS cell"
    )
    salted_probes_df, replicated_sites_df = salt_cells(
        probes_df, probes_df.where("site IN (0, 8999)"), 500
    )
    assert (
        max(
            count
            for *_, count in salted_probes_df.groupBy("cell", "party").count().collect()
        )
        < 600
    )
    assert salted_probes_df.join(replicated_sites_df, ["cell", "party"]).count() == 9000


def test_long_common_prefix_does_not_cause_all_pairs_matching(spark):
    names_df = spark.range(1000).selectExpr(
        "id", "repeat('Royal Rugby Club of ', 5) || left(md5(string(id)), 12) AS text"
    )
    matches = signature_matches(
        names_df.withColumn("text", F.expr("text || 'x'")), names_df
    ).toArrow()
    assert set(
        zip(*matches.select(["probe_id", "target_id"]).to_pydict().values())
    ) == {(n, n) for n in range(1000)}
    assert max(Counter(matches["signature"].to_pylist()).values()) < 100


def test_large_squads_are_paired_in_blocks_without_false_positives(spark):
    group_expr = "named_struct('size', 1000, 'group', id % 30) AS group"
    member_expr = "if(id < 90, id div 30, 10 + pmod(xxhash64(id), 8000)) AS member"
    memberships_df = runtime.materialize(
        spark.range(30_000).selectExpr(group_expr, member_expr).distinct()
    )
    squads_by_player = defaultdict(set)
    for (_, squad), player in memberships_df.collect():
        squads_by_player[player].add(squad)
    candidates = (
        large_group_candidates(memberships_df, 5, listed_groups=256)
        .distinct()
        .collect()
    )
    assert (0, 1) in candidates and all(
        len(squads_by_player[a] & squads_by_player[b]) >= 5 for a, b in candidates
    )
    assert (
        largest_partition_fraction(
            generate_pairs_by_block(
                memberships_df.where("group.group = 0").withColumn("rest", F.lit(0))
            )
        )
        < 0.4
    )


@pytest.mark.parametrize("count", [100_000, 300_000])
def test_pairing_partitions_scale_with_squad_count(spark, plan_of, count):
    squads_df = spark.range(count).selectExpr(
        "id AS group", "sequence(1, 48) AS members", "1 AS value"
    )
    [num_partitions] = set(
        re.findall(
            r"rangepartitioning\(group.*?, (\d+)\)",
            plan_of(frequent_pairs(squads_df, 5)),
        )
    )
    assert count * (48 * 47 / 2) / int(num_partitions) <= 2_500_000


@pytest.fixture
def heavy_player_files(spark, tmp_path):
    """Return models in a new session, backed by eight player stats files with an open cost of 8 MB each."""
    source_dir = write_source_files(
        tmp_path,
        make_input_tables(
            match_details=[match("m1")], player_stats=[make_appearance("p0")]
        ),
    )
    for index in range(1, 8):
        write_source_files(tmp_path, {"player_stats": [make_appearance(f"p{index}")]})
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return Models.from_folder(session, source_dir)


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 4), ("32m", 2)])
def test_deduplication_uses_small_splits_unless_size_is_configured(
    heavy_player_files, chosen, tasks
):
    players_df = heavy_player_files.stg_player_stats
    if chosen:
        players_df.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    assert (
        distinct_rows(players_df.withColumn("task", F.spark_partition_id()), "task")
        .distinct()
        .count()
        == tasks
    )


@pytest.mark.parametrize("name", ["dim_player", "fact_player_match"])
def test_player_marts_scan_small_splits(heavy_player_files, name):
    assert heavy_player_files[name].count() == 8
    assert heavy_player_files.stg_player_stats.rdd.getNumPartitions() == 4


def test_player_fact_keeps_coalesced_shuffle_partitions_small(heavy_player_files):
    session = heavy_player_files.fact_player_match.sparkSession
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    forty_mb_df = session.range(500_000).selectExpr(
        *(f"xxhash64(id, {n}) AS value_{n}" for n in range(10))
    )
    assert forty_mb_df.repartition("value_0").rdd.getNumPartitions() >= 3


def test_scratch_storage_does_not_grow_with_iterations(spark):
    checkpoint_dir = Folder(spark, runtime.shared_folder(spark))
    initial_count = len(checkpoint_dir.names())
    find_component_roots(spark.range(60).selectExpr("id + 1 AS high", "id AS low"))
    chain_df = spark.range(12).selectExpr(
        "stack(2, id, id + 1, id, 0L, id + 1, id, 0L, id)"
    )
    adjusted_ratings(
        chain_df.toDF("team_id", "opponent_id", "team_score", "opponent_score"),
        tolerance=1e-3,
    )
    assert len(checkpoint_dir.names()) == initial_count + 2


def stub_session_without_checkpoint_dir(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(stub_session_without_checkpoint_dir("yarn", {}))
    configured_session = stub_session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.scratch_folder(configured_session).startswith("hdfs:///shared/")
    assert runtime.shared_folder(stub_session_without_checkpoint_dir("local[2]", {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_path = runtime.shared_folder(spark).split(":")[-1]
    assert all(
        checkpoint_path in file
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_only_transient_results_are_removed(spark):
    checkpoint_dir = Folder(spark, runtime.shared_folder(spark))
    retained_df = runtime.materialize(spark.range(3))
    initial_names = checkpoint_dir.names()
    with runtime.transient_results():
        assert runtime.materialize(retained_df).count() == 3
        assert len(checkpoint_dir.names()) == len(initial_names) + 1
    assert checkpoint_dir.names() == initial_names and retained_df.count() == 3
