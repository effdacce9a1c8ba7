"""Batch and streaming readers that load a folder's input tables with their declared schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ruckmart.schemas import INPUT_TABLES
from ruckmart.sources.files import Folder


class Tables(Protocol):
    """Table lookup by name, as provided by a `SourceFolder`, a `Warehouse`, `Models` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class TablesWithOverrides:
    """A table lookup that checks `replacements` first and falls back to `tables`."""

    tables: Tables
    replacements: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.replacements[name] if name in self.replacements else self.tables[name]
        )


class SourceFolder:
    """A folder that holds each input table as `NAME.parquet`, which may be one file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Stream a table's existing and new files. Any backlog is processed in micro-batches of bounded size."""
        # The file source only accepts a single file through a glob, and waits without error if nothing matches.
        if not Folder(self.spark, self.path).exists(f"{name}.parquet"):
            raise FileNotFoundError(f"no table {name} in {self.path}")
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return reader.parquet(f"{escaped_path}/{{{name}.parquet}}")
