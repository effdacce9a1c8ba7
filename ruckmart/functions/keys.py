"""Surrogate keys, order-independent key pairs and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from ruckmart.config import UNKNOWN_KEY

KEY_SEPARATOR = "~"
KEY_HEX_DIGITS = 15


def surrogate_key(first_column: str, *other_columns: str) -> Column:
    """Build a 60-bit key from the MD5 of the concatenated columns, or null if any of them is null.

    The key is deterministic, so fact tables can compute it without joining to the dimension.
    """
    parts = [F.col(first_column).cast("string")]
    for name in other_columns:
        parts += [F.lit(KEY_SEPARATOR), F.col(name).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, KEY_HEX_DIGITS), 16, 10).cast(
        "long"
    )


def coalesce_unknown_key(key: str) -> Column:
    """Replace a null dimension key with the key of the dimension's Unknown row."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def unordered_pair(one: Column, other: Column) -> tuple[Column, Column]:
    """Return the two values in ascending order, nulls first."""
    return F.when(one.isNotNull() & other.isNotNull(), F.least(one, other)), F.greatest(
        one, other
    )


def known_unordered_pair(one: Column, other: Column) -> tuple[Column, Column]:
    """Like `unordered_pair`, but return two nulls if either value is null."""
    both_not_null = one.isNotNull() & other.isNotNull()
    return F.when(both_not_null, F.least(one, other)), F.when(
        both_not_null, F.greatest(one, other)
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests for multiple distinct non-null values in a group; null if there are none.

    Comparing the min and max hash needs a single hash aggregate, avoiding the extra shuffle of a distinct count.
    """
    value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.min(value_hash) != F.max(value_hash)


def fingerprint(fields: Sequence[StructField]) -> dict[str, Column]:
    """Return two 64-bit hashes of the fields, for testing row equality without comparing every column.

    `xxhash64` skips nulls, so the null mask is hashed as well, and arrays are hashed as JSON.
    """
    values_sql = ", ".join(
        (
            f"to_json(`{field.name}`)"
            if isinstance(field.dataType, ArrayType)
            else f"`{field.name}`"
        )
        for field in fields
    )
    null_mask_sql = ", ".join(f"`{field.name}` IS NULL" for field in fields)
    return {
        "fingerprint_1": F.expr(
            f"xxhash64(xxhash64(struct({null_mask_sql})), struct({values_sql}))"
        ),
        "fingerprint_2": F.expr(
            f"xxhash64(struct({values_sql}), xxhash64(struct({null_mask_sql})))"
        ),
    }
