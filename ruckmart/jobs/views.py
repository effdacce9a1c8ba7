"""Expose the staging and intermediate models as views that persist across sessions.

Views store no data. The warehouse only records metadata: the published models, their settings and their source tables.
Later sessions rebuild the query plans from that metadata, against the current contents of those tables.
"""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import Settings
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.jobs.reference import reference_files
from ruckmart.operators.rows import literal_table, union_by_name
from ruckmart.plans.models import (
    INTERMEDIATE,
    STAGING,
    LazyModels,
    Models,
    SeasonModels,
)
from ruckmart.runtime import checkpoint
from ruckmart.schemas import TEAM_MEASURES
from ruckmart.sources.files import Folder
from ruckmart.sources.tables import TablesWithOverrides, SourceFolder
from ruckmart.sources.warehouse import Warehouse

# View inputs: three incrementally loaded feeds, plus the registry and reference tables.
FEEDS = ("match_details", "team_stats", "player_stats")
VIEW_INPUTS = (
    *FEEDS,
    "match_registry",
    "ref_team_name_mapping",
    "ref_venue_team_mapping",
    "ref_match_home_team_override",
)

# The column that `describe_views` aggregates for each view. Defaults to `tries`.
_SUMMARY_COLUMNS = {
    "stg_match_details": "home_score",
    "team_match_scores": "derived_score",
    "team_match_points": "total_points",
}

# Columns of `scored_sides` that no view reads.
_UNPUBLISHED_COLUMNS = (
    "competition_id",
    "side",
    "source_team_id",
    "opponent_at_home",
    "opponent_reported_score",
    "opponent_derived_score",
)


def publish_views(
    warehouse: Warehouse,
    settings: Settings = Settings(),
    source: str | None = None,
    csv_folder: str | None = None,
) -> None:
    """Create or replace the six views over the warehouse tables, or over the tables in a `source` folder.

    If `csv_folder` is given, the reference tables are read from it.
    """
    folders = {"source": source, "csv_folder": csv_folder}
    folders = {
        key: path and Folder(warehouse.spark, str(path)).absolute()
        for key, path in folders.items()
    }
    warehouse.write_note(
        "views",
        {
            "names": [*STAGING, *INTERMEDIATE],
            "settings": settings.as_document(),
            **folders,
        },
    )


def _materialize_shared_models(models: Models, measures: Collection[str]) -> None:
    """Checkpoint the models that the views reference more than once, so Spark doesn't rescan their inputs each time."""
    for name in ("dated_matches", "stg_match_details"):
        models.substitute(name, checkpoint(models[name]))
    unused_measures = (name for name in TEAM_MEASURES if name not in measures)
    models.substitute(
        "scored_sides",
        checkpoint(models.scored_sides.drop(*unused_measures, *_UNPUBLISHED_COLUMNS)),
    )


class ModelViews(Mapping[str, DataFrame]):
    """The views published in a warehouse. `views[name]` always reads the current state of the tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def __iter__(self) -> Iterator[str]:
        return iter(self._warehouse.read_note("views").get("names", ()))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self, measures: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Return all views over a consistent snapshot of the tables.

        A query over all views can pass the team `measures` it reads. The shared models are then materialized eagerly,
        once, and the other measures are dropped from `team_match_stats`.
        """
        warehouse = self._warehouse
        spark = self._warehouse.spark
        if not (metadata := warehouse.read_note("views")):
            return {}
        tables = (
            SourceFolder(spark, metadata["source"]) if metadata["source"] else warehouse
        )
        reference_tables = (
            reference_files(spark, metadata["csv_folder"])
            if metadata["csv_folder"]
            else {}
        )
        models_cls = (
            SeasonModels
            if tables is warehouse and warehouse.scope_of("match_details")
            else LazyModels
        )
        models = models_cls(
            TablesWithOverrides(tables, reference_tables),
            Settings.from_document(metadata["settings"]),
        )
        if measures is not None:
            _materialize_shared_models(models, measures)
        return {name: models[name] for name in metadata["names"]}

    def attach(self) -> None:
        """Register a `snapshot` as temporary views for use in `spark.sql`."""
        for name, df in self.snapshot().items():
            df.createOrReplaceTempView(name)


def describe_views(views: ModelViews) -> DataFrame:
    """Summarize each view: row and match counts, and the non-null count and sum of one representative column."""
    snapshot = views.snapshot(measures=["tries"])
    values = union_by_name(
        df.select(
            F.lit(name).alias("view_name"),
            "match_id",
            F.col(_SUMMARY_COLUMNS.get(name, "tries")).cast("double").alias("value"),
            F.lit(1).alias("row"),
        )
        for name, df in snapshot.items()
    )
    view_names = literal_table(
        values.sparkSession, [{"view_name": name} for name in snapshot]
    )
    return (
        union_by_name([view_names, values])
        .groupBy("view_name")
        .agg(
            F.count("row").alias("row_count"),
            F.count_distinct("match_id").alias("matches"),
            F.count("value").alias("filled"),
            sum_or_zero("value").alias("total"),
        )
    )
