"""Split conflated player ids, each shared by several people, into individual persons.

Within a player id, rows belong to the same person if they are linked, directly or transitively, by:

* the same name, ignoring case, accents, punctuation and notes in parentheses. This applies across clubs, since
  players transfer, unless the name appears for two clubs on the same day;
* the same club, weight, height and position, which indicates one player with a changed or incorrect name.

A name with an initial resolves to the full name if exactly one matches within the id or, failing that, the club.

Rows without a usable name never create a person. They are assigned to the best match on club, weight, height and position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.config import UNIDENTIFIED_PLAYER
from ruckmart.functions.keys import has_multiple_values
from ruckmart.functions.text import normalize_unicode
from ruckmart.identity.player_ids import find_team_conflict_days
from ruckmart.operators.components import cluster_members
from ruckmart.operators.joins import anti_join, flag_matching, keep_matching, lookup
from ruckmart.operators.rows import filter_not_null, nan_to_null
from ruckmart.plans.staging import filter_known_players
from ruckmart.runtime import materialize

# An alias is a raw (player id, name, team name) combination. All rows of an alias resolve to the same person.
ALIAS_KEY = ("player_id", "name", "team")

# Names that the source uses when a row has no identifiable person.
PLACEHOLDER_NAMES = ("TBC", "Team Total", "Trialist", "Unlisted Player")

_PROFILE_COLUMNS = ("player_id", "club", "weight_kg", "height_cm", "position")

# Join keys for matching an unnamed row to a person with the same player id, in priority order.
_MATCHING_KEYS = (
    ("club", "weight_kg", "height_cm"),
    ("weight_kg", "height_cm"),
    ("club", "position"),
    ("club",),
)


def _normalize_names(named_df: DataFrame) -> DataFrame:
    """Normalize each id's names to `short_name` (first name as an initial) and `full_name` (null if identical)."""
    without_notes = F.regexp_replace(
        normalize_unicode(F.col("name"), "NFKD"), r"(?s)\(.*\)", " "
    )
    cleaned_name = F.regexp_replace(F.lower(without_notes), r"[^\p{L}\p{N}\s]", "")
    return (
        named_df.select("player_id", "name")
        .distinct()
        .withColumn("full_name", F.trim(F.regexp_replace(cleaned_name, r"\s+", " ")))
        .withColumn("short_name", F.regexp_replace("full_name", r"\A(\S)\S* ", "$1 "))
        .withColumn("full_name", F.nullif("full_name", "short_name"))
    )


def _with_club(df: DataFrame, name_mapping_df: DataFrame) -> DataFrame:
    mapped_df = lookup(
        df,
        name_mapping_df.withColumnRenamed("team_id", "slug"),
        {"team": "source_team_name"},
    )
    return mapped_df.withColumn("club", F.coalesce("slug", "team"))


def _get_conflation_candidates(
    named_df: DataFrame, name_mapping_df: DataFrame
) -> DataFrame:
    """Count appearances, with `club` and normalized names, for the few ids with multiple names or a team conflict."""
    names_df = materialize(_normalize_names(named_df)).where(F.col("short_name") != "")
    name_flags_df = names_df.groupBy("player_id").agg(
        (has_multiple_values("short_name") | has_multiple_values("full_name")).alias(
            "renamed"
        )
    )
    candidate_ids_df = (
        name_flags_df.where("renamed")
        .select("player_id")
        .union(find_team_conflict_days(named_df).select("player_id"))
    )
    candidates_df = lookup(
        named_df,
        keep_matching(names_df, candidate_ids_df, ["player_id"]),
        ["player_id", "name"],
        "inner",
    )
    return (
        _with_club(candidates_df, name_mapping_df)
        .groupBy(
            *_PROFILE_COLUMNS, "name", "short_name", "full_name", "team", "game_date"
        )
        .agg(F.count("*").alias("appearances"))
    )


def _with_name_cluster(df: DataFrame) -> DataFrame:
    """Add `bearer`, a cluster key shared by rows that resolve to the same person by name alone."""
    unique_full_name = F.when(
        ~has_multiple_values("full_name"), F.min("full_name")
    ).alias("only_fit")
    resolved_df = df
    for keys in (["player_id", "short_name"], ["player_id", "short_name", "club"]):
        resolved_df = lookup(resolved_df, df.groupBy(*keys).agg(unique_full_name), keys)
        resolved_df = resolved_df.withColumn(
            "full_name", F.coalesce("full_name", "only_fit")
        ).drop("only_fit")
    resolved_df = resolved_df.withColumn(
        "full_name", F.coalesce("full_name", "short_name")
    )

    name_keys = ["player_id", "full_name"]
    identity_key = F.struct(
        *name_keys, F.when(F.col("has_namesake"), F.col("club")).alias("club")
    )
    flagged_df = flag_matching(
        resolved_df,
        find_team_conflict_days(resolved_df, name_keys, "club"),
        name_keys,
        "has_namesake",
    )
    return flagged_df.withColumn("bearer", F.md5(F.to_json(identity_key)))


def _most_frequent(column: str) -> Column:
    return F.max_by(column, F.struct("appearances", column))


def _assign_unnamed_aliases(
    unnamed_df: DataFrame, clustered_df: DataFrame
) -> DataFrame:
    """Assign each unnamed alias the `cluster` in `clustered_df` that is most often the best match for its rows."""
    appearances = F.sum("appearances").alias("appearances")
    profiles_df = unnamed_df.groupBy(
        *dict.fromkeys((*ALIAS_KEY, *_PROFILE_COLUMNS))
    ).agg(F.count("*").alias("appearances"))
    for priority, keys in enumerate(_MATCHING_KEYS):
        candidates_df = clustered_df.groupBy("player_id", *keys, "cluster").agg(
            appearances
        )
        best_cluster_df = candidates_df.groupBy("player_id", *keys).agg(
            _most_frequent("cluster").alias(f"fit_{priority}")
        )
        profiles_df = lookup(profiles_df, best_cluster_df, ["player_id", *keys])
    cluster = F.coalesce(
        *(f"fit_{priority}" for priority in range(len(_MATCHING_KEYS)))
    ).alias("cluster")
    cluster_counts_df = profiles_df.groupBy(*ALIAS_KEY, "club", cluster).agg(
        appearances
    )
    top_cluster = F.max_by(
        "cluster", F.struct(F.col("cluster").isNotNull(), "appearances", "cluster")
    ).alias("cluster")
    return filter_not_null(
        cluster_counts_df.groupBy(*ALIAS_KEY, "club").agg(appearances, top_cluster),
        "cluster",
    )


def split_conflated_players(
    player_stats_df: DataFrame, name_mapping_df: DataFrame
) -> DataFrame:
    """Map every alias of each conflated player id to a person.

    `keeps_id` marks the person with the most appearances, who retains the source id as `person_id`. The others get
    a generated id, as does every person under `UNIDENTIFIED_PLAYER`.
    """
    named_df = nan_to_null(
        player_stats_df.where(~F.col("name").isin(*PLACEHOLDER_NAMES))
    )
    candidates_df = materialize(
        _with_name_cluster(
            materialize(_get_conflation_candidates(named_df, name_mapping_df))
        )
    )
    appearances = F.sum("appearances").alias("appearances")
    aliases_df = candidates_df.groupBy(*ALIAS_KEY, "club", "bearer").agg(appearances)
    aliases_df = materialize(
        cluster_members(aliases_df, candidates_df, "bearer", _PROFILE_COLUMNS)
    )

    persons_df = aliases_df.groupBy("player_id", "cluster").agg(
        appearances, _most_frequent("name").alias("person_name")
    )
    player_ids_df = persons_df.groupBy("player_id").agg(
        F.count("*").alias("persons"), _most_frequent("cluster").alias("main")
    )
    player_ids_df = materialize(player_ids_df.where(F.col("persons") > 1))

    # Skip unnamed rows under `UNIDENTIFIED_PLAYER`, since they could belong to any player.
    unnamed_df = anti_join(
        keep_matching(
            filter_known_players(player_stats_df), player_ids_df, ["player_id"]
        ),
        aliases_df,
        ["player_id", "name"],
    )
    clustered_df = lookup(
        candidates_df,
        aliases_df.select("bearer", "cluster").distinct(),
        ["bearer"],
        "inner",
    )
    assigned_df = _assign_unnamed_aliases(
        _with_club(nan_to_null(unnamed_df), name_mapping_df), materialize(clustered_df)
    )
    conflated_df = lookup(
        aliases_df.drop("bearer").unionByName(assigned_df),
        player_ids_df,
        ["player_id"],
        "inner",
    )
    keeps_id = (F.col("cluster") == F.col("main")) & (
        F.col("player_id") != UNIDENTIFIED_PLAYER
    )
    return lookup(
        conflated_df, persons_df.select("cluster", "person_name"), ["cluster"], "inner"
    ).select(
        *ALIAS_KEY,
        "club",
        "appearances",
        F.when(keeps_id, F.col("player_id"))
        .otherwise(F.concat_ws("-", "player_id", "cluster"))
        .alias("person_id"),
        "person_name",
        keeps_id.alias("keeps_id"),
        "persons",
    )


def assign_persons(
    player_stats_df: DataFrame, person_mapping_df: DataFrame
) -> DataFrame:
    """Add `person_id` to raw player rows using the `split_conflated_players` mapping, defaulting to `player_id`."""
    assigned_df = lookup(
        player_stats_df,
        person_mapping_df.select(*ALIAS_KEY, "person_id"),
        ALIAS_KEY,
        nulls_match=True,
    )
    return assigned_df.withColumn("person_id", F.coalesce("person_id", "player_id"))
