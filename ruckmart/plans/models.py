"""The model dependency graph for one set of input tables."""

from collections.abc import Collection
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ruckmart.config import Settings
from ruckmart.plans import competitions, dimensions, fixtures, players, results, staging
from ruckmart.runtime import materialize
from ruckmart.schemas import INPUT_TABLES, TEAM_MEASURES
from ruckmart.sources.tables import SourceFolder, Tables

STAGING = ("stg_match_details", "stg_team_stats", "stg_player_stats")
INTERMEDIATE = ("team_match_stats", "team_match_scores", "team_match_points")
DIMENSIONS = ("dim_date", "dim_player", "dim_team", "dim_stadium", "dim_position")
MARTS = ("fact_team_match", *DIMENSIONS)


class Models:
    """Exposes each model as an attribute, planned on first access. `models[name]` returns a model or input table."""

    def __init__(self, tables: Tables, settings: Settings = Settings()) -> None:
        self._tables = tables
        self.settings = settings
        self._inputs: dict[str, DataFrame] = {}
        self._computed: set[str] = set()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> Self:
        return cls(SourceFolder(spark, folder), settings)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            return getattr(self, name)
        # Load each input once so that all models see the same file snapshot, even while new files land.
        if name not in self._inputs:
            self._inputs.setdefault(name, self._tables[name])
        return self._inputs[name]

    def substitute(self, name: str, materialized: DataFrame) -> None:
        """Replace a model with a materialized copy for all plans built afterwards."""
        setattr(self, name, materialized)
        self._computed.add(name)

    def compute_once(self, name: str) -> DataFrame:
        """Materialize a model that is about to be read several times."""
        if name not in self._computed:
            self.substitute(name, materialize(self[name]))
        return self[name]

    def for_checking(self, columns: Collection[str] = ()) -> Self:
        """Return a copy in which the team fact and its intermediate models share one materialized DataFrame.

        To keep that DataFrame small, team measures not listed in `columns` may be dropped.
        """
        models = type(self)(self, self.settings)
        for name in tuple(self._computed):
            models.substitute(name, self[name])
        models.stg_match_details = self.stg_match_details
        if "scored_sides" not in self._computed:
            unused_measures = (name for name in TEAM_MEASURES if name not in columns)
            models.substitute(
                "scored_sides", materialize(self.scored_sides.drop(*unused_measures))
            )
        return models

    def publish_view(self, name: str) -> DataFrame:
        """Register a model as a temporary view of the same name, without materializing it."""
        self[name].createOrReplaceTempView(name)
        return self[name]

    # Staging

    @cached_property
    def unusable_registry_dates(self) -> DataFrame:
        return staging.invalid_registry_rows(self["match_registry"])

    @cached_property
    def dated_matches(self) -> DataFrame:
        """Matches with their registry dates. Always materialized, because deduplication reads them more than once."""
        return materialize(
            staging.dated_matches(
                self["match_details"], staging.registry_dates(self["match_registry"])
            )
        )

    @cached_property
    def stg_match_details(self) -> DataFrame:
        return staging.drop_unlabelled_duplicates(
            self.dated_matches, known=self.dated_matches
        )

    @cached_property
    def stg_team_stats(self) -> DataFrame:
        return staging.stg_team_stats(self["team_stats"])

    @cached_property
    def current_team_stats(self) -> DataFrame:
        return staging.current_team_stats(self["team_stats"])

    @cached_property
    def stg_player_stats(self) -> DataFrame:
        return staging.stg_player_stats(self["player_stats"], self.settings.cleaning)

    # Fixture resolution and scoring

    @cached_property
    def resolved_matches(self) -> DataFrame:
        return fixtures.resolve_home(self.stg_match_details, self)

    @cached_property
    def kept_matches(self) -> DataFrame:
        return fixtures.dedupe_fixtures(self.resolved_matches)

    @cached_property
    def fixture_records(self) -> DataFrame:
        return fixtures.fixture_records(self.compute_once("resolved_matches"))

    @cached_property
    def sides(self) -> DataFrame:
        return fixtures.attach_team_stats(
            fixtures.unpivot_sides(self.kept_matches), self.current_team_stats
        )

    @cached_property
    def scored_sides(self) -> DataFrame:
        return results.score_sides(self.sides, self.settings.scoring)

    @cached_property
    def completed_sides(self) -> DataFrame:
        return results.completed_sides(self.scored_sides)

    @cached_property
    def club_results(self) -> DataFrame:
        """`completed_sides` with missing competitions filled. Prefer `completed_sides` if they are not needed."""
        imputed = competitions.impute_missing_competitions(self.dated_matches)
        return results.fill_missing_competitions(self.completed_sides, imputed)

    # Published intermediate models

    @cached_property
    def team_match_stats(self) -> DataFrame:
        return fixtures.team_match_stats(self.scored_sides)

    @cached_property
    def team_match_scores(self) -> DataFrame:
        return results.team_match_scores(self.scored_sides)

    @cached_property
    def team_match_points(self) -> DataFrame:
        return results.team_match_points(self.scored_sides)

    # Marts

    @cached_property
    def fact_team_match(self) -> DataFrame:
        return results.fact_team_match(self.scored_sides)

    @cached_property
    def fact_player_match(self) -> DataFrame:
        return players.fact_player_match(
            self.stg_player_stats, self.kept_matches, self["ref_position"]
        )

    @cached_property
    def dim_player(self) -> DataFrame:
        return players.dim_player(
            players.count_votes(self.stg_player_stats),
            self["ref_position"],
            self["ref_team"],
        )

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self["ref_team"], self["ref_stadium"])

    @cached_property
    def dim_stadium(self) -> DataFrame:
        return dimensions.dim_stadium(self["ref_stadium"])

    @cached_property
    def dim_position(self) -> DataFrame:
        return dimensions.dim_position(self["ref_position"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self["ref_rounds"], self.settings.calendar)


class LazyModels(Models):
    """Models as lazy query plans. Nothing is computed or written until they are read."""

    @cached_property
    def dated_matches(self) -> DataFrame:
        return staging.dated_matches(
            self["match_details"], staging.registry_dates(self["match_registry"])
        )


class SeasonModels(Models):
    """Models built on a season extract, whose raw tables contain only current, correctly dated rows."""

    @cached_property
    def dated_matches(self) -> DataFrame:
        return self["match_details"].select(*staging.STAGED_MATCH_COLUMNS)

    @cached_property
    def stg_match_details(self) -> DataFrame:
        return self.dated_matches

    @cached_property
    def stg_team_stats(self) -> DataFrame:
        return self["team_stats"]

    @cached_property
    def current_team_stats(self) -> DataFrame:
        return self["team_stats"].drop("players").dropDuplicates(list(staging.SIDE_KEY))
