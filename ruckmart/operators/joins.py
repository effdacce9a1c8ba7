"""Many-to-one joins that tolerate key skew on the many side.

There are no broadcast hints here, because nearly every table grows with the data. Spark broadcasts the lookup
side only while its size is under the threshold, and otherwise shuffles both sides and splits skewed partitions.

Spark can split a skewed partition only if both inputs come directly from a shuffle, which is not the case when one
has just been aggregated on the join key. A null-safe comparison partitions on different expressions than the
aggregation, which reintroduces the shuffle. These joins therefore use null-safe equality by default, and filter out
null keys beforehand unless they are meant to match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.rows import filter_not_null

# Join keys: column names shared by both sides, or a mapping from left column names to right column names.
Keys = Sequence[str] | Mapping[str, str]


def _as_mapping(keys: Keys) -> Mapping[str, str]:
    return keys if isinstance(keys, Mapping) else {name: name for name in keys}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to `table` on `keys`, adding the non-key columns of `table`."""
    keys = _as_mapping(keys)
    if not nulls_match:
        table = filter_not_null(table, *keys.values())
    aliases = {right_key: f"_lookup_{right_key}" for right_key in keys.values()}
    condition = " AND ".join(
        f"`{left_key}` <=> `{aliases[right_key]}`"
        for left_key, right_key in keys.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _distinct_keys(table: DataFrame, keys: Keys) -> DataFrame:
    return table.select(*_as_mapping(keys).values()).distinct()


def keep_matching(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    *,
    nulls_match: bool = False,
    for_grouping: bool = False,
) -> DataFrame:
    """Return the rows whose `keys` exist in `table` (a semi join).

    Set `for_grouping` when the result is next grouped by the same keys. This joins on the plain keys, so the grouping
    reuses the shuffle, and uses an inner join, because Spark would push a semi join below the step that narrowed the
    rows. Skewed keys are then split only in a session configured with `force_skew_join_optimization`.
    """
    if nulls_match or not for_grouping:
        return lookup(
            rows,
            _distinct_keys(table, keys),
            keys,
            "left_semi",
            nulls_match=nulls_match,
        )
    keys = _as_mapping(keys)
    # Deduplicating the keys as a struct forces a separate shuffle before the join, which lets Spark handle skew.
    key_struct = F.struct(
        *(F.col(right_key).alias(left_key) for left_key, right_key in keys.items())
    )
    unique_keys = table.select(key_struct.alias("key")).distinct().select("key.*")
    return rows.join(unique_keys, list(keys)).select(*rows.columns)


def anti_join(
    rows: DataFrame, table: DataFrame, keys: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose `keys` do not exist in `table`."""
    return lookup(
        rows, _distinct_keys(table, keys), keys, "left_anti", nulls_match=nulls_match
    )


def flag_matching(
    rows: DataFrame, table: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's `keys` exist in `table`."""
    flagged = lookup(
        rows, _distinct_keys(table, keys).withColumn(flag_col, F.lit(True)), keys
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def lookup_roles(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    value_col: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Join a lookup table once per role. `roles` maps each foreign key to the output column for `value_col`."""
    for foreign_key, output_col in roles.items():
        rows = lookup(
            rows,
            table.select(key, F.col(value_col).alias(output_col)),
            {foreign_key: key},
        )
    return rows


def overlay(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert by dropping `target` rows whose keys are in `replaced` (default: `updates`), then appending `updates`."""
    return anti_join(
        target, updates if replaced is None else replaced, keys, nulls_match=True
    ).unionByName(updates)
