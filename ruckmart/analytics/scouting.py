"""Text scouting reports for each club, generated from the marts with Spark expressions.

Each section formats a per-club aggregate as a sentence. Sentences with missing values evaluate to null and are
omitted, so a report only contains statements supported by the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.keys import surrogate_key
from ruckmart.functions.scoring import result_letter
from ruckmart.operators.joins import anti_join, keep_matching, lookup
from ruckmart.operators.ranking import first_per_group, top_k_per_group
from ruckmart.operators.rows import filter_not_null, melt, union_by_name
from ruckmart.plans.staging import filter_known_players
from ruckmart.runtime import materialize
from ruckmart.sources.tables import Tables

# Maps each reported measure to (display label, direction): 1 if higher is better, -1 if lower is better.
TRAIT_MEASURES = {
    "tries": ("tries", 1),
    "line_breaks": ("line breaks", 1),
    "offloads": ("offloads", 1),
    "turnovers_won": ("turnovers won", 1),
    "dominant_tackles": ("dominant tackles", 1),
    "tackles_missed": ("missed tackles", -1),
    "penalties_conceded": ("penalties conceded", -1),
    "turnovers": ("turnovers conceded", -1),
}

# Measures for which the report names the club's top player, mapped to their display labels.
KEY_PLAYER_MEASURES = {"points": "points", "tackles_made": "tackles", "tries": "tries"}

RECENT_MATCHES = 5

# Minimum match count and absolute z-score (relative to the mean across clubs) required to report a trait.
TRAIT_MIN_MATCHES = 3
TRAIT_MIN_DEVIATION = 0.5


def _concat_text(*parts: str | Column) -> Column:
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def _format_decimal(value: Column) -> Column:
    return F.format_number(value, 1)


def _summarize_results(results: DataFrame) -> DataFrame:
    is_win = F.col("result") == "W"
    is_home = F.col("is_home") == "Y"

    def format_wins(venue: str, condition: Column) -> Column:
        text = _concat_text(
            f"{venue} they have won ",
            F.count_if(is_win & condition),
            " of ",
            F.count_if(condition),
            ".",
        )
        return F.when(F.count_if(condition) > 0, text)

    overall_text = _concat_text(
        *("Their record is played ", F.count("*"), ", won ", F.count_if(is_win)),
        *(
            ", drawn ",
            F.count_if(F.col("result") == "D"),
            ", lost ",
            F.count_if(F.col("result") == "L"),
        ),
        *(
            ", scoring ",
            _format_decimal(F.avg("team_score")),
            " and conceding ",
            _format_decimal(F.avg("opponent_score")),
        ),
        " points a match.",
    )
    return results.groupBy("team_key").agg(
        F.count("*").alias("played"),
        F.count_if(is_win).alias("won"),
        F.concat_ws(
            " ",
            overall_text,
            format_wins("At home", is_home),
            format_wins("Away", ~is_home),
        ).alias("record"),
    )


def _recent_form(results: DataFrame) -> DataFrame:
    recent_results = top_k_per_group(
        results, ["team_key"], [F.desc("date_key"), F.desc("match_id")], RECENT_MATCHES
    )
    oldest_first = F.sort_array(F.collect_list(F.struct("place", "result")), asc=False)
    return recent_results.groupBy("team_key").agg(
        F.array_join(oldest_first["result"], "").alias("form")
    )


def _strengths_and_weaknesses(fact: DataFrame) -> DataFrame:
    """Return each club's main strength and weakness: the measures with its best and worst z-scores."""
    team_means = (
        melt(fact, ["team_key"], list(TRAIT_MEASURES))
        .groupBy("team_key", "measure")
        .agg(F.avg("value").alias("mean"), F.count("*").alias("matches"))
        .where(F.col("matches") >= TRAIT_MIN_MATCHES)
    )
    baselines = team_means.groupBy("measure").agg(
        F.avg("mean").alias("typical"), F.stddev_pop("mean").alias("spread")
    )
    is_measure = {measure: F.col("measure") == measure for measure in TRAIT_MEASURES}
    label = F.coalesce(
        *(
            F.when(is_measure[measure], name)
            for measure, (name, _) in TRAIT_MEASURES.items()
        )
    )
    direction = F.coalesce(
        *(
            F.when(is_measure[measure], sign)
            for measure, (_, sign) in TRAIT_MEASURES.items()
        )
    )
    # Safe to broadcast: the baselines have only one row per measure.
    scored_traits = team_means.join(F.broadcast(baselines), "measure").select(
        "team_key",
        "measure",
        F.try_divide(
            direction * (F.col("mean") - F.col("typical")), F.col("spread")
        ).alias("edge"),
        _concat_text(
            label,
            ": ",
            _format_decimal(F.col("mean")),
            " a match against a typical ",
            _format_decimal(F.col("typical")),
            ".",
        ).alias("text"),
    )
    trait = F.struct("edge", "measure", "text")
    z_score = F.col("edge")
    return scored_traits.groupBy("team_key").agg(
        F.max(F.when(z_score >= TRAIT_MIN_DEVIATION, trait)).alias("strength"),
        F.min(F.when(z_score <= -TRAIT_MIN_DEVIATION, trait)).alias("weakness"),
    )


def _key_players(marts: Tables) -> DataFrame:
    totals = (
        filter_known_players(filter_not_null(marts["fact_player_match"], "team_key"))
        .groupBy("team_key", "player_key")
        .agg(
            *(
                F.sum(measure).alias(label)
                for measure, label in KEY_PLAYER_MEASURES.items()
            )
        )
    )
    candidates = melt(
        totals, ["team_key", "player_key"], list(KEY_PLAYER_MEASURES.values())
    ).where(F.col("value") > 0)
    leaders = first_per_group(
        candidates, ["team_key", "measure"], [F.desc("value"), "player_key"]
    )
    leaders = lookup(
        leaders,
        marts["dim_player"].select("player_key", "name", "primary_position_key"),
        ["player_key"],
    )
    position_groups = (
        marts["dim_position"]
        .where("position_group != 'Unknown'")
        .select("position_id", "position_group")
    )
    leaders = lookup(leaders, position_groups, {"primary_position_key": "position_id"})
    position_suffix = F.coalesce(
        _concat_text(" (", F.lower("position_group"), ")"), F.lit("")
    )
    text = _concat_text(
        F.trim("name"),
        position_suffix,
        " leads in ",
        F.col("measure"),
        " with ",
        F.col("value"),
        ".",
    )
    sentences = F.sort_array(F.collect_list(F.struct("measure", text.alias("text"))))
    return leaders.groupBy("team_key").agg(
        F.nullif(F.array_join(sentences["text"], " "), F.lit("")).alias("leaders")
    )


def _clubs(marts: Tables, fact: DataFrame) -> DataFrame:
    """Return the clubs in `dim_team`, plus clubs in the fact table that only have a slug in the name mapping."""
    slugs = marts["ref_team_name_mapping"].select(
        surrogate_key("team_id").alias("team_key"), "team_id"
    )
    unmatched_clubs = anti_join(
        keep_matching(slugs, fact, ["team_key"]), marts["dim_team"], ["team_key"]
    )
    clubs = first_per_group(
        union_by_name([marts["dim_team"], unmatched_clubs]),
        ["team_key"],
        ["home_stadium_key"],
    )
    stadiums = marts["dim_stadium"].select("stadium_key", "stadium_name")
    return lookup(clubs, stadiums, {"home_stadium_key": "stadium_key"}).select(
        "team_key", "team_id", "team_name", "head_coach", "stadium_name"
    )


def scouting_reports(marts: Tables) -> DataFrame:
    """Generate one `report` per club in `dim_team` or the team fact table, with its supporting summary statistics."""
    fact = filter_not_null(marts["fact_team_match"], "team_key")
    fact = fact.select(
        "team_key",
        "match_id",
        "date_key",
        "is_home",
        "team_score",
        "opponent_score",
        *TRAIT_MEASURES,
    )
    fact = materialize(fact)
    results = fact.withColumn(
        "result", result_letter(F.col("team_score"), F.col("opponent_score"))
    )
    results = filter_not_null(results, "result")
    clubs = _clubs(marts, fact)
    for section in (
        _summarize_results(results),
        _recent_form(results),
        _strengths_and_weaknesses(fact),
        _key_players(marts),
    ):
        clubs = clubs.join(section, "team_key", "left")
    report = F.concat_ws(
        " ",
        _concat_text("Scouting report on ", F.coalesce("team_name", "team_id"), "."),
        _concat_text("They play at ", F.col("stadium_name"), "."),
        _concat_text("Their head coach is ", F.col("head_coach"), "."),
        F.coalesce("record", F.lit("They have no completed match on record.")),
        _concat_text("Their latest results, oldest first, read ", F.col("form"), "."),
        _concat_text("Their main strength is in ", F.col("strength.text")),
        _concat_text("The weakness to target is in ", F.col("weakness.text")),
        "leaders",
    )
    return clubs.select(
        "team_key",
        "team_id",
        "team_name",
        F.zeroifnull("played").alias("played"),
        F.zeroifnull("won").alias("won"),
        "form",
        F.col("strength.measure").alias("strength"),
        F.col("weakness.measure").alias("weakness"),
        report.alias("report"),
    )
