"""Update stored tables in place with corrections, newly fetched files and late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import Correction, ScoringRules
from ruckmart.functions.dates import timestamp_literal
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.jobs.ingest import decode_kind, first_row_per_file
from ruckmart.operators.joins import anti_join, keep_matching
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import correct_values, filter_not_null, union_by_name
from ruckmart.plans import results, staging
from ruckmart.plans.incremental import build_revision, find_matches_on_affected_dates
from ruckmart.runtime import materialize
from ruckmart.schemas import MATCH_ATTRIBUTES, PLAYER_STATS
from ruckmart.sources.landing import file_rows
from ruckmart.sources.tables import TablesWithOverrides, Tables
from ruckmart.sources.warehouse import Warehouse

MATCHES = "matches"
FACT = "fact_team_match"

_MATCH_COLUMNS = ("match_id", *MATCH_ATTRIBUTES, "landed_at")


def repair_table(
    warehouse: Warehouse, name: str, column: str, corrections: Sequence[Correction]
) -> DataFrame:
    """Apply corrections to one column of a stored table, rewrite the table in place and return it."""
    return warehouse.rewrite(name, correct_values(warehouse[name], column, corrections))


def store_current_matches(details: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `matches` table with the latest record for each match."""
    return warehouse.replace(
        MATCHES, staging.current_details(details).select(*_MATCH_COLUMNS)
    )


def incoming_matches(files: DataFrame) -> DataFrame:
    """Return the most recently fetched row per match from the landed files, with the fetch time as `landed_at`."""
    df = filter_not_null(
        first_row_per_file(file_rows(decode_kind(files, "match"))), "match_id"
    )
    latest = first_per_group(df, ["match_id"], [F.desc("fetched_at"), F.desc("path")])
    return latest.withColumnRenamed("fetched_at", "landed_at").select(*_MATCH_COLUMNS)


def merge_matches(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new or more recent match records into `matches`, and return the table with an `action` per match.

    A more recent record replaces the entire stored row, and is `updated` if its content differs or `unchanged` if not.
    New matches are `inserted` and all others are `untouched`, so a missing file never deletes a match.
    """
    existing = warehouse[MATCHES].select(
        "match_id",
        F.struct(*MATCH_ATTRIBUTES).alias("stored"),
        F.col("landed_at").alias("stored_at"),
    )
    is_new = F.col("stored_at").isNull()
    is_unchanged = F.struct(*MATCH_ATTRIBUTES) == F.col("stored")
    action = (
        F.when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    upserts = incoming.join(existing, "match_id", "left").where(
        is_new | (F.col("landed_at") > F.col("stored_at"))
    )
    upserts = materialize(upserts.select(*_MATCH_COLUMNS, action.alias("action")))
    warehouse.upsert(MATCHES, upserts.drop("action"), ["match_id"])
    merged = warehouse[MATCHES].join(
        upserts.select("match_id", "action"), "match_id", "left"
    )
    return merged.drop("landed_at").fillna("untouched", ["action"])


def incoming_careers(files: DataFrame) -> DataFrame:
    """Return the rows with non-null keys from the landed player files, with the fetch time as `landed_at`."""
    df = filter_not_null(
        file_rows(decode_kind(files, "player")), "player_id", "match_id"
    )
    return df.withColumnRenamed("fetched_at", "landed_at").select(*PLAYER_STATS.names)


def replace_player_histories(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the full history of each incoming player in `player_stats`, and return a change summary per player.

    A player file covers a full career, so matches it no longer lists are deleted. Other players are `untouched`.
    A season-scoped player table is rejected because it doesn't contain full histories.
    """
    existing = warehouse["player_stats"]
    incoming = warehouse.upsert("player_stats", incoming, ["player_id"])

    keys = keep_matching(existing, incoming, ["player_id"]).selectExpr(
        "player_id", "match_id", "true AS is_old"
    )
    keys = keys.union(incoming.selectExpr("player_id", "match_id", "false"))
    key_counts = keys.groupBy("player_id", "match_id").agg(
        F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
    )
    changes = key_counts.groupBy("player_id").agg(
        F.sum("old").alias("replaced"),
        F.count_if(F.col("old") == 0).alias("added"),
        F.count_if(F.col("new") == 0).alias("removed"),
    )
    player_totals = (
        warehouse["player_stats"]
        .groupBy("player_id")
        .agg(
            F.count("*").alias("rows_after"),
            sum_or_zero("tackles_made").alias("tackles_after"),
        )
    )
    action = (
        F.when(F.col("replaced") > 0, "replaced")
        .when(F.col("replaced") == 0, "inserted")
        .otherwise("untouched")
    )
    return player_totals.join(changes, "player_id", "left").select(
        "player_id",
        action.alias("action"),
        F.coalesce("replaced", "rows_after").alias("rows_before"),
        "rows_after",
        F.zeroifnull("added").alias("matches_added"),
        F.zeroifnull("removed").alias("matches_removed"),
        "tackles_after",
    )


def tables_as_of(tables: Tables, cutoff: date) -> Tables:
    """Return the tables with the team fact's input feeds filtered to rows landed before `cutoff`."""
    before_cutoff = F.col("landed_at") < timestamp_literal(cutoff)
    return TablesWithOverrides(
        tables,
        {
            name: tables[name].where(before_cutoff)
            for name in ("match_details", "team_stats")
        },
    )


def _snapshot_per_match(fact: DataFrame, label: str) -> DataFrame:
    """Collect each match's two fact rows into a sorted array for comparison, and sum their points."""
    return fact.groupBy("match_id").agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias(label),
        F.sum("total_points").alias(f"{label}_points"),
    )


def refresh_fact(
    tables: Tables,
    warehouse: Warehouse,
    since: date,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Incrementally refresh the team fact table with data landed on or after `since`, and return the changed matches.

    Rebuilds only the fixtures the new data can affect, reads only their months of the fact table, and writes only the
    differences. `change` is `insert`, `update` or `delete` (e.g. when a late-arriving duplicate supersedes a match).
    A season-scoped fact table is rejected.
    """
    warehouse.require_unscoped(FACT)
    details = tables["match_details"]
    team_stats = tables["team_stats"]
    is_late = F.col("landed_at") >= timestamp_literal(since)
    late_ids = materialize(
        union_by_name(
            feed.where(is_late).select("match_id") for feed in (details, team_stats)
        )
    )
    affected_dates = find_matches_on_affected_dates(tables["match_registry"], late_ids)
    revision = build_revision(
        details, team_stats, late_ids, affected_dates, tables, rules
    )
    rebuilt = materialize(results.fact_team_match(revision.scored_sides))
    existing = keep_matching(
        warehouse.read_near(FACT, affected_dates), revision.match_ids, ["match_id"]
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = materialize(
        _snapshot_per_match(existing, "old")
        .join(_snapshot_per_match(rebuilt, "new"), "match_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select("match_id", change_type.alias("change"), "old_points", "new_points")
    )
    # This also covers matches stored under a different month because their registry date has since changed.
    deleted_ids = anti_join(revision.match_ids, rebuilt, ["match_id"])
    warehouse.upsert(
        FACT,
        keep_matching(rebuilt, changes, ["match_id"]),
        ["match_id"],
        deleted=deleted_ids,
    )
    return changes
