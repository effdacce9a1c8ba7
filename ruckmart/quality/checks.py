"""Declare data quality checks and evaluate them in a single pass.

Running each check as a separate query would scan a relation once per check. Instead, each relation is scanned once,
and each row emits an evidence record for every applicable check: a key to count, a value outside the accepted list,
a foreign key, or a parent key. A single aggregation over these records then evaluates all checks. It needs no join
and uses map-side partial aggregation, so it handles both skewed keys and large parent tables.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruckmart.operators.rows import literal_table, union_by_name
from ruckmart.sources.tables import Tables

PASS, WARN, ERROR = "pass", "warn", "error"
CHECK_KEY = ("relation", "kind", "subject")

# These check kinds count one failure per violating row. The others count one per distinct violating value.
_COUNTED_BY_ROW = ("not_null", "relationship")


@dataclass(frozen=True)
class Check:
    """A data quality check on a relation. Create instances with the factory functions below."""

    relation: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    accepted_values: tuple = ()
    parent: tuple[str, str] | None = None

    @property
    def labels(self) -> dict[str, str]:
        """The fields that identify this check in a report."""
        return {
            "relation": self.relation,
            "kind": self.kind,
            "subject": ",".join(self.columns),
        }


def not_null(relation: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Require each column to contain no nulls."""
    return [Check(relation, "not_null", (column,), severity) for column in columns]


def unique(relation: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Require each column's non-null values to be unique."""
    return [Check(relation, "unique", (column,), severity) for column in columns]


def unique_combination(
    relation: str, *columns: str, severity: str = ERROR
) -> list[Check]:
    """Require the columns to form a unique composite key, treating nulls as equal."""
    return [Check(relation, "combination", columns, severity)]


def accepted(
    relation: str, *columns: str, values: Sequence, severity: str = ERROR
) -> list[Check]:
    """Require each column's non-null values to be in `values`."""
    return [
        Check(relation, "accepted", (column,), severity, accepted_values=tuple(values))
        for column in columns
    ]


def relationship(
    relation: str, column: str, *, parent: tuple[str, str], severity: str = ERROR
) -> list[Check]:
    """Require each non-null value to exist in `parent`, a (relation, column) pair. The column types must match."""
    return [Check(relation, "relationship", (column,), severity, parent=parent)]


def checked_columns(checks: Sequence[Check]) -> set[str]:
    """Return the names of all columns that the checks validate."""
    return {column for check in checks for column in check.columns}


def _build_evidence_struct(
    check_no: int, key_columns: Sequence[str], *, allowed: int = 0, rows: int = 1
) -> Column:
    """Build the evidence struct that a row emits for one check and key.

    A key violates the check if the sum of its `rows` exceeds `allowed`, unless it has a matching parent record,
    which is marked by `rows=0`.
    """
    key_sql = ", ".join(f"string(`{name}`)" for name in key_columns)
    return F.expr(
        f"struct({check_no} AS check_no, array({key_sql}) AS key, {rows} AS rows, {allowed} AS allowed)"
    )


def _build_check_evidence(
    check_no: int, check: Check, id_columns: Sequence[str]
) -> Column:
    value = F.col(f"`{check.columns[0]}`")
    match check.kind:
        case "not_null":
            return F.when(value.isNull(), _build_evidence_struct(check_no, id_columns))
        case "accepted":
            return F.when(
                ~value.isin(*check.accepted_values),
                _build_evidence_struct(check_no, check.columns),
            )
        case "unique":
            return F.when(
                value.isNotNull(),
                _build_evidence_struct(check_no, check.columns, allowed=1),
            )
        case "combination":
            return _build_evidence_struct(check_no, check.columns, allowed=1)
        case "relationship":
            return F.when(
                value.isNotNull(), _build_evidence_struct(check_no, check.columns)
            )
    raise ValueError(f"unknown kind of check: {check.kind}")


def _build_check_catalogue(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Build a DataFrame with one row per check definition. Its size is independent of data volume."""
    rows = [
        {"check_no": index, **check.labels, "severity": check.severity}
        for index, check in enumerate(checks)
    ]
    return literal_table(spark, rows)


def find_violations(checks: Sequence[Check], relations: Tables) -> DataFrame:
    """Return one row per check and violating `key` (an array of strings), with its `row_count`.

    The key holds the violating value. For `not_null` checks, it holds the row's first two columns to help locate it.
    """
    evidence = defaultdict(list)
    for check_no, check in enumerate(checks):
        evidence[check.relation].append(
            _build_check_evidence(
                check_no, check, relations[check.relation].columns[:2]
            )
        )
        if check.parent:
            parent, parent_column = check.parent
            evidence[parent].append(
                _build_evidence_struct(check_no, [parent_column], rows=0)
            )
    all_evidence = union_by_name(
        relations[name].select(F.explode(F.array(*structs)).alias("item"))
        for name, structs in evidence.items()
    )
    violations = (
        all_evidence.where(F.col("item").isNotNull())
        .groupBy("item.check_no", "item.key", "item.allowed")
        .agg(
            F.sum("item.rows").alias("row_count"),
            (F.min("item.rows") == 0).alias("has_parent"),
        )
        .where((F.col("row_count") > F.col("allowed")) & ~F.col("has_parent"))
    )
    with_metadata = violations.join(
        F.broadcast(_build_check_catalogue(all_evidence.sparkSession, checks)),
        "check_no",
    )
    return with_metadata.select(*CHECK_KEY, "key", "row_count")


def summarize_check_results(
    checks: Sequence[Check], violations: DataFrame
) -> DataFrame:
    """Return each check's `failures` count and `status`: `pass` if there are no failures, otherwise its severity."""
    weight = F.when(F.col("kind").isin(*_COUNTED_BY_ROW), F.col("row_count")).otherwise(
        1
    )
    failures = violations.groupBy(*CHECK_KEY).agg(F.sum(weight).alias("failures"))
    # Safe to broadcast: `failures` has at most one row per declared check.
    results = _build_check_catalogue(violations.sparkSession, checks).join(
        F.broadcast(failures), list(CHECK_KEY), "left"
    )
    status = F.when(F.col("failures").isNull(), PASS).otherwise(F.col("severity"))
    return results.select(
        *CHECK_KEY, F.zeroifnull("failures").alias("failures"), status.alias("status")
    )


def run_checks(checks: Sequence[Check], relations: Tables) -> DataFrame:
    """Evaluate the checks and return the failure count and status of each."""
    return summarize_check_results(checks, find_violations(checks, relations))
