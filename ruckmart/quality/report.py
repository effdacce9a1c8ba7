"""Run data quality checks on the models and store the results."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.rows import literal_table, union_by_name
from ruckmart.plans.models import Models
from ruckmart.quality.checks import (
    CHECK_KEY,
    ERROR,
    PASS,
    WARN,
    Check,
    checked_columns,
    find_violations,
    summarize_check_results,
)
from ruckmart.quality.match_rules import MATCH_RULES
from ruckmart.quality.suites import checks_by_layer
from ruckmart.runtime import run_concurrently
from ruckmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CheckReport:
    """Stored check output: one result row per check and one violation row per violating value."""

    results: DataFrame
    violations: DataFrame

    def failed(self) -> bool:
        """Return True if any check has error status. Warnings are ignored."""
        return not self.results.where(F.col("status") == ERROR).isEmpty()

    def summary(self) -> DataFrame:
        """Return check status counts by layer and kind."""
        status_by_column = {"passed": PASS, "warned": WARN, "errored": ERROR}
        return self.results.groupBy("layer", "kind").agg(
            F.count("*").alias("checks"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_column.items()
            ),
            F.sum("failures").alias("failures"),
        )


def model_violations(checks: Sequence[Check], models: Models) -> DataFrame:
    """Extend `find_violations` to match rules, whose `key` is the match ID followed by the row values."""
    generic_checks = [check for check in checks if check.kind not in MATCH_RULES]
    violation_dfs = [find_violations(generic_checks, models)] if generic_checks else []
    for check in checks:
        if check.kind in MATCH_RULES:
            labels = (F.lit(label).alias(name) for name, label in check.labels.items())
            key = F.array_prepend("values", F.col("match_id")).alias("key")
            violation_dfs.append(
                MATCH_RULES[check.kind](models).select(*labels, key, "row_count")
            )
    return union_by_name(violation_dfs)


def run_and_store_checks(models: Models, warehouse: Warehouse) -> CheckReport:
    """Run all checks without failing fast, and overwrite the `check_violations` and `check_results` tables."""
    layers = checks_by_layer(models.settings)
    checks = [check for suite in layers.values() for check in suite]
    check_layers_df = literal_table(
        warehouse.spark,
        [
            {"layer": layer, **check.labels}
            for layer, suite in layers.items()
            for check in suite
        ],
    )
    # The two expensive models are independent, so compute them concurrently.
    check_models, dim_player_df = run_concurrently(
        warehouse.spark,
        partial(models.for_checking, checked_columns(checks)),
        partial(models.compute_once, "dim_player"),
    )
    check_models.substitute("dim_player", dim_player_df)
    violations_df = warehouse.replace(
        "check_violations", model_violations(checks, check_models)
    )
    results_df = summarize_check_results(checks, violations_df)
    results_df = check_layers_df.join(results_df, list(CHECK_KEY)).select(
        "layer", *results_df.columns
    )
    return CheckReport(warehouse.replace("check_results", results_df), violations_df)
