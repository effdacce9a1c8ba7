"""Command-line interface.

Exits with 1 when a command that enforces data quality checks finds an error, and with 2 when it refuses to write
all-season data to a single-season table.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ruckmart.catalog import QUERIES
from ruckmart.config import SeasonScope, Settings
from ruckmart.jobs import build, download, extract, reference, updates, views
from ruckmart.plans.models import MARTS, Models
from ruckmart.quality.report import run_and_store_checks
from ruckmart.runtime import build_session
from ruckmart.sources.tables import TablesWithOverrides, SourceFolder, Tables
from ruckmart.sources.warehouse import ScopeError, Warehouse
from ruckmart.streaming import league, matches, players

MAX_DISPLAY_ROWS = 30


@dataclass(frozen=True)
class _CommandContext:
    """The parsed options, input tables, warehouse and settings passed to each command."""

    options: argparse.Namespace
    source: SourceFolder
    tables: Tables
    warehouse: Warehouse
    settings: Settings

    @property
    def scope(self) -> SeasonScope:
        return SeasonScope(
            self.options.competition, self.options.start, self.options.end
        )

    def season_tables(self) -> Tables:
        """Return the input tables, first downloading the season's landing tables if a URL was given."""
        if not self.options.url:
            return self.tables
        downloaded_tables = download.download_season(
            self.options.url, self.tables["ref_team"], self.scope
        )
        self.warehouse.replace("file_status", downloaded_tables.pop("file_status"))
        return TablesWithOverrides(self.tables, downloaded_tables)


def _show(df: DataFrame, failed: bool = False) -> int:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
    return int(failed)


def _extract(run: _CommandContext) -> int:
    """Extract one competition's season into three raw tables."""
    return _show(extract.extract_season(run.season_tables(), run.warehouse, run.scope))


def _season(run: _CommandContext) -> int:
    """Extract one season, load the reference tables, then build and validate its star schema."""
    build.run_season(run.season_tables(), run.warehouse, run.scope, run.settings)
    return _show(
        build.club_summary(run.warehouse).orderBy("league_points", ascending=False)
    )


def _backfill(run: _CommandContext) -> int:
    """Backfill the matches of every competition by season."""
    matches_df = extract.backfill_seasons(run.tables, run.warehouse, run.options.season)
    return _show(
        matches_df.groupBy("season", "rescued").count().orderBy("season", "rescued")
    )


def _load_reference(run: _CommandContext) -> int:
    """Load the seven reference tables into the warehouse."""
    return _show(
        reference.describe_columns(
            reference.load_reference_tables(run.tables, run.warehouse)
        )
    )


def _build(run: _CommandContext) -> int:
    """Build and validate the star schema for all competitions and seasons."""
    models = Models(run.tables, run.settings)
    views.publish_views(
        run.warehouse, run.settings, run.source.path, run.options.reference_files
    )
    if run.options.gated:
        report = build.gated_build(models, run.warehouse)
        return _show(report.relations, report.failed)
    build.build_star_schema(models, run.warehouse)
    return _show(build.describe_marts(run.warehouse))


def _check(run: _CommandContext) -> int:
    """Run all data quality checks and store their results and violations."""
    report = run_and_store_checks(Models(run.tables, run.settings), run.warehouse)
    return _show(report.summary().orderBy("layer", "kind"), report.failed())


def _sql(run: _CommandContext) -> int:
    """Run a SQL query against the warehouse tables and the views published by a build."""
    run.warehouse.publish_views()
    views.ModelViews(run.warehouse).attach()
    return _show(run.source.spark.sql(run.options.statement))


def _refresh(run: _CommandContext) -> int:
    """Apply late-arriving and corrected records to the stored team fact table."""
    changes_df = updates.refresh_fact(
        run.tables, run.warehouse, run.options.since, run.settings.scoring
    )
    return _show(changes_df.groupBy("change").count())


_STREAMING_TABLES = {
    "current_matches": lambda run, feed: matches.current_matches(
        feed("match_details"), run.warehouse
    ),
    "score_swaps": lambda run, feed: matches.score_swaps(
        feed("match_details"), feed("team_stats"), run.warehouse, run.settings.scoring
    ),
    "overdue_stats": lambda run, feed: matches.overdue_stats(
        feed("match_details"), feed("team_stats"), run.warehouse
    ),
    "league_points": lambda run, feed: league.league_points(
        feed("match_details"),
        feed("team_stats"),
        run.tables,
        run.warehouse,
        run.settings.scoring,
    ),
    "fact_team_match": lambda run, feed: league.fact_team_match(
        feed("match_details"),
        feed("team_stats"),
        run.tables,
        run.warehouse,
        run.settings.scoring,
    ),
    "player_totals": lambda run, feed: players.player_totals(
        feed("player_stats"), run.warehouse, run.settings.cleaning
    ),
    "dim_player": lambda run, feed: players.dim_player(
        feed("player_stats"), run.tables, run.warehouse, run.settings.cleaning
    ),
    "arrival_windows": lambda run, feed: players.arrival_windows(
        feed("player_stats"), run.warehouse
    ),
}


def _stream(run: _CommandContext) -> int:
    """Update a streaming table, resuming from its last checkpoint."""
    table = _STREAMING_TABLES[run.options.table](run, run.source.stream)
    table.start(run.options.every).awaitTermination()
    return _show(run.warehouse[table.name])


def _query(run: _CommandContext) -> int:
    """Run a named query with its default settings and store the result as `result_NAME`."""
    query = QUERIES[run.options.name]
    query_kwargs = (
        {"warehouse": run.warehouse}
        if "warehouse" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(run.source.spark, run.source.path, **query_kwargs)
    return _show(run.warehouse.replace(f"result_{run.options.name}", result_df))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ruckmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")

    def add_command(
        name: str,
        action: Callable[[_CommandContext], int],
        *,
        configurable: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, reference_files=None, settings=None)
        subparser.add_argument(
            "--source", default=".", help="folder of input tables, each as NAME.parquet"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder in which to store tables"
        )
        subparser.add_argument(
            "--database",
            help="afterwards, register the stored marts in this catalog database",
        )
        if configurable:
            subparser.add_argument(
                "--reference-files",
                help="folder of CSV files to take the hand-kept tables from",
            )
            subparser.add_argument(
                "--settings",
                help="TOML file of scoring, cleaning and calendar settings",
            )
        return subparser

    for subparser in (add_command("extract", _extract), add_command("season", _season)):
        subparser.add_argument(
            "--competition", default=SeasonScope.competition_id, help="the source's id"
        )
        subparser.add_argument(
            "--start",
            type=date.fromisoformat,
            default=SeasonScope.start,
            help="first day",
        )
        subparser.add_argument(
            "--end",
            type=date.fromisoformat,
            default=SeasonScope.end,
            help="last midnight",
        )
        subparser.add_argument(
            "--url", help="download the season's match, team and player files from here"
        )
    add_command("backfill", _backfill).add_argument(
        "--season", type=int, action="append", help="reload only this season"
    )
    add_command("load-reference", _load_reference)
    add_command("build", _build).add_argument(
        "--gated", action="store_true", help="publish only what passes its checks"
    )
    add_command("check", _check)
    add_command("refresh", _refresh).add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the earliest landed_at not yet applied, in UTC",
    )
    add_command("sql", _sql, configurable=False).add_argument("statement")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("table", choices=_STREAMING_TABLES)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    add_command("query", _query, configurable=False).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ruckmart").setLevel(logging.INFO)
    settings = Settings.from_toml(options.settings) if options.settings else Settings()
    spark = SparkSession.getActiveSession() or build_session()
    source = SourceFolder(spark, options.source)
    reference_tables = (
        reference.reference_files(spark, options.reference_files)
        if options.reference_files
        else {}
    )
    warehouse = Warehouse(spark, options.warehouse)
    try:
        exit_code = options.action(
            _CommandContext(
                options,
                source,
                TablesWithOverrides(source, reference_tables),
                warehouse,
                settings,
            )
        )
    except ScopeError as error:
        logging.getLogger(__name__).error("%s", error)
        return 2
    if options.database:
        for name in warehouse.keys() & {*MARTS, "fact_player_match"}:
            warehouse.register(name, options.database)
    return exit_code
