"""Resolve team names, source ids and venues to clubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.squads import identified_players
from ruckmart.functions.text import normalize_name
from ruckmart.operators.components import cluster_members
from ruckmart.operators.joins import anti_join, lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import filter_not_null
from ruckmart.operators.similarity import find_fuzzy_matches, find_similar_sets
from ruckmart.runtime import materialize


def infer_venue_clubs(matches_df: DataFrame, venue_mapping_df: DataFrame) -> DataFrame:
    """Return each venue's most frequent club and inferred owner: the only club in all its matches (minimum two)."""
    valid_matches_df = filter_not_null(matches_df, "venue_id", "home_slug", "away_slug")
    exploded_clubs = F.posexplode(
        F.array_distinct(F.array("home_slug", "away_slug"))
    ).alias("listed", "club")
    club_counts_df = (
        valid_matches_df.select("venue_id", exploded_clubs)
        .groupBy("venue_id", "club")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("listed") == 0).alias("listed_first"),
        )
    )
    venues_df = club_counts_df.groupBy("venue_id").agg(
        F.sum("listed_first").alias("matches"),
        F.min_by("club", F.struct(-F.col("visits"), "club")).alias("top_club"),
        F.max("visits").alias("top_matches"),
        # A match has two teams, so two clubs can both appear in every match only if no other club appears.
        ((F.count("*") == 2) & (F.min("visits") == F.max("visits"))).alias("is_tied"),
    )
    is_owner = (
        (F.col("top_matches") == F.col("matches"))
        & (F.col("matches") >= 2)
        & ~F.col("is_tied")
    )
    mapped_df = venue_mapping_df.withColumnRenamed("team_id", "mapped_club")
    return (
        venues_df.withColumn("inferred_club", F.when(is_owner, F.col("top_club")))
        .drop("is_tied")
        .join(mapped_df, "venue_id", "left")
    )


def suggest_team_aliases(
    match_details_df: DataFrame, player_stats_df: DataFrame, name_mapping_df: DataFrame
) -> DataFrame:
    """Return each unmapped team name with the closest mapped name within an edit distance of 2, if any."""
    source_names_df = match_details_df.select(
        F.explode(F.array("home_team", "away_team")).alias("source_name")
    )
    source_names_df = filter_not_null(
        source_names_df.union(player_stats_df.select("team")), "source_name"
    )
    name_counts_df = source_names_df.groupBy("source_name").agg(
        F.count("*").alias("uses")
    )
    unmapped_df = anti_join(
        name_counts_df, name_mapping_df, {"source_name": "source_team_name"}
    )
    unmapped_df = materialize(
        unmapped_df.withColumn("probe", normalize_name(F.col("source_name")))
    )

    mapped_df = name_mapping_df.select(
        normalize_name(F.col("source_team_name")).alias("target"),
        F.col("source_team_name").alias("suggested_name"),
        F.col("team_id").alias("suggested_team_id"),
    )
    candidates_df = lookup(
        find_fuzzy_matches(unmapped_df, mapped_df),
        first_per_group(mapped_df, ["target"], ["suggested_name"]),
        ["target"],
    )
    closest_df = first_per_group(
        candidates_df, ["probe"], ["distance", "suggested_name"]
    )
    return lookup(unmapped_df, closest_df, ["probe"]).select(
        "source_name", "uses", "suggested_name", "suggested_team_id", "distance"
    )


def team_identity_clusters(match_details_df: DataFrame) -> DataFrame:
    """Assign each source team id to a cluster of ids linked by shared names."""
    teams_df = match_details_df.selectExpr(
        "stack(2, home_team_id, home_team, away_team_id, away_team) AS (source_team_id, name)"
    )
    teams_df = teams_df.withColumn(
        "name", F.nullif(normalize_name(F.col("name")), F.lit(""))
    )
    aliases_df = materialize(filter_not_null(teams_df, "source_team_id").distinct())
    clustered_df = cluster_members(aliases_df, aliases_df, "source_team_id", ["name"])
    cluster_sizes_df = clustered_df.groupBy("cluster").agg(
        F.count_distinct("source_team_id").alias("cluster_ids"),
        F.count_distinct("name").alias("cluster_names"),
    )
    team_ids_df = clustered_df.select("source_team_id", "cluster").distinct()
    return lookup(
        team_ids_df, cluster_sizes_df, ["cluster"], "inner"
    ).withColumnRenamed("cluster", "cluster_id")


def roster_overlap(current_stats_df: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Find pairs of source team ids whose roster overlap suggests they are the same club."""
    rosters_df = current_stats_df.select(
        F.col("team_id").alias("set"),
        F.explode(identified_players(F.col("players"))).alias("member"),
    )
    return find_similar_sets(rosters_df.distinct(), threshold).withColumnsRenamed(
        {"a": "team_a", "b": "team_b"}
    )
