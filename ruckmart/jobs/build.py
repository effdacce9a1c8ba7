"""Star schema build jobs: a full build, a build gated by data quality checks, and an end-to-end season run."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import SeasonScope, Settings
from ruckmart.functions.keys import surrogate_key
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.jobs.extract import extract_season
from ruckmart.jobs.reference import load_reference_tables
from ruckmart.jobs.views import publish_views
from ruckmart.operators.rows import filter_not_null, literal_table, union_by_name
from ruckmart.plans.fixtures import attach_team_stats, get_measure_columns
from ruckmart.plans.models import (
    DIMENSIONS,
    INTERMEDIATE,
    MARTS,
    STAGING,
    Models,
    SeasonModels,
)
from ruckmart.plans.results import fact_team_match
from ruckmart.quality.checks import (
    ERROR,
    PASS,
    WARN,
    checked_columns,
    summarize_check_results,
)
from ruckmart.quality.report import CheckReport, model_violations, run_and_store_checks
from ruckmart.quality.suites import checks_by_layer
from ruckmart.runtime import run_concurrently
from ruckmart.sources.tables import Tables
from ruckmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"

# Upstream relations that must pass their checks before each relation is built in a gated build.
DEPENDENCIES = {
    "team_match_stats": (
        "stg_match_details",
        "stg_team_stats",
        "ref_team_name_mapping",
        "ref_venue_team_mapping",
        "ref_match_home_team_override",
    ),
    "team_match_scores": ("team_match_stats",),
    "team_match_points": ("team_match_scores",),
    "fact_team_match": ("team_match_points",),
    "dim_player": ("stg_player_stats", "ref_position", "ref_team"),
    "dim_team": ("ref_team", "ref_stadium"),
    "dim_stadium": ("ref_stadium",),
    "dim_position": ("ref_position",),
    "dim_date": ("ref_rounds",),
}

_CHECKSUM_MODULUS = 1_000_003


def build_star_schema(
    models: Models, warehouse: Warehouse, scope: SeasonScope | None = None
) -> CheckReport:
    """Overwrite the six marts, register their upstream models as temporary views, and store all check results.

    Failed checks don't block the build; use `gated_build` for that. Pass `scope` if the models cover a single season.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.replace(name, df, scope=scope and str(scope))

    def write_dimension(name: str) -> None:
        models.substitute(name, write_table(name, models[name]))

    def write_fact() -> Models:
        """Resolve scores on a narrow projection shared with the checks, and join all measures only for the fact."""
        checks = [
            check
            for layer in checks_by_layer(models.settings).values()
            for check in layer
        ]
        pruned_models = models.for_checking(checked_columns(checks))
        sides = pruned_models.scored_sides.drop(
            *get_measure_columns(pruned_models.scored_sides)
        )
        fact = fact_team_match(attach_team_stats(sides, models.current_team_stats))
        models.substitute("fact_team_match", write_table("fact_team_match", fact))
        return pruned_models

    check_models, *_ = run_concurrently(
        warehouse.spark,
        write_fact,
        *(partial(write_dimension, name) for name in DIMENSIONS),
    )
    for name in MARTS:
        check_models.substitute(name, models[name])
    for name in (*STAGING, *INTERMEDIATE):
        models.publish_view(name)
    return run_and_store_checks(check_models, warehouse)


def describe_marts(warehouse: Warehouse) -> DataFrame:
    """Return counts and a first-column checksum for each stored mart, for comparing builds."""
    marts = {name: warehouse[name] for name in MARTS}
    keys = union_by_name(
        df.select(F.lit(name).alias("mart"), df[0].alias("key"))
        for name, df in marts.items()
    )
    mart_names = literal_table(warehouse.spark, [{"mart": name} for name in MARTS])
    return (
        union_by_name([mart_names, keys.groupBy("mart", "key").count()])
        .groupBy("mart")
        .agg(
            sum_or_zero("count").alias("row_count"),
            F.count("key").alias("distinct_keys"),
            sum_or_zero(F.when(F.col("key").isNull(), F.col("count"))).alias(
                "null_keys"
            ),
            sum_or_zero(F.pmod("key", _CHECKSUM_MODULUS) * F.col("count")).alias(
                "key_checksum"
            ),
        )
    )


@dataclass(frozen=True)
class GateReport:
    """Result of a gated build: one status row per relation, and whether any relation had an error."""

    relations: DataFrame
    failed: bool


def _dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of relations in topological order, each depending only on earlier groups."""
    sorter = TopologicalSorter(DEPENDENCIES)
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        yield level
        sorter.done(*level)


def _build_and_check(models: Models, relations: Sequence[str]) -> dict[str, list[str]]:
    """Build the given relations and return the severities of each relation's failed checks."""
    # Materialize first so the published data is exactly what was checked, even if the inputs change in between.
    to_materialize = [name for name in relations if name in MARTS]
    if "team_match_stats" in relations:
        to_materialize.append("scored_sides")
    run_concurrently(
        models[relations[0]].sparkSession,
        *(partial(models.compute_once, name) for name in to_materialize),
    )

    layers = checks_by_layer(models.settings).values()
    checks = [
        check for layer in layers for check in layer if check.relation in relations
    ]
    severities = {name: [] for name in relations}
    for failure in (
        summarize_check_results(checks, model_violations(checks, models))
        .where(F.col("status") != PASS)
        .collect()
    ):
        log.warning(
            "%(relation)s fails %(kind)s on %(subject)s %(failures)d times",
            failure.asDict(),
        )
        severities[failure.relation].append(failure.status)
    return severities


def gated_build(models: Models, warehouse: Warehouse) -> GateReport:
    """Validate each relation before building its dependents, and publish the marts that pass or only have warnings.

    An error skips all downstream relations. Unpublished marts keep their existing data.
    """
    statuses, failed_checks, published = {}, {}, set()
    for level in _dependency_levels():
        ready = [
            name
            for name in level
            if all(statuses[dep] in (PASS, WARN) for dep in DEPENDENCIES.get(name, ()))
        ]
        statuses |= dict.fromkeys(level, SKIPPED)
        if not ready:
            continue
        for name, severities in _build_and_check(models, ready).items():
            statuses[name] = next(
                (severity for severity in (ERROR, WARN) if severity in severities), PASS
            )
            failed_checks[name] = len(severities)
        valid_marts = {
            name: models[name]
            for name in ready
            if name in MARTS and statuses[name] != ERROR
        }
        published.update(warehouse.replace_all(valid_marts))

    rows = [
        {
            "relation": name,
            "status": status,
            "failed_checks": failed_checks.get(name),
            "published": name in published,
        }
        for name, status in statuses.items()
    ]
    return GateReport(
        literal_table(warehouse.spark, rows), failed=ERROR in statuses.values()
    )


def run_season(
    tables: Tables,
    warehouse: Warehouse,
    scope: SeasonScope,
    settings: Settings = Settings(),
) -> CheckReport:
    """Extract a season, load the reference tables, then build and validate the marts from the stored tables."""
    run_concurrently(
        warehouse.spark,
        partial(extract_season, tables, warehouse, scope),
        partial(load_reference_tables, tables, warehouse),
    )
    publish_views(warehouse, settings)
    return build_star_schema(SeasonModels(warehouse, settings), warehouse, scope)


def club_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize matches, score corrections, league points and players for each club in the stored fact table."""
    totals = (
        filter_not_null(warehouse["fact_team_match"], "team_key")
        .groupBy("team_key")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("is_home") == "Y").alias("home_matches"),
            F.count_if("is_score_swapped").alias("swapped"),
            sum_or_zero("total_points").alias("league_points"),
        )
    )
    team_names = warehouse["ref_team"].select(
        surrogate_key("team_id").alias("team_key"), "team_name"
    )
    player_counts = warehouse["dim_player"].groupBy("team_key").count()
    return (
        totals.join(team_names, "team_key", "left")
        .join(player_counts, "team_key", "left")
        .select(
            "team_key",
            "team_name",
            *totals.columns[1:],
            F.zeroifnull("count").alias("players"),
        )
    )
