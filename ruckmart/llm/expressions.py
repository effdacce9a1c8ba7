"""Expression helpers for array columns, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise re-evaluate it at each use in a higher-order function."""
    return F.transform(F.array(value), body)[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in `[start, stop)`, or an empty array if `stop <= start`."""
    return F.transform(
        F.array_repeat(start, stop - start), lambda base, index: base + index
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of a numeric array, starting from 0, with the overall total appended.

    `combine` must be associative. Scanning in blocks takes O(n^1.5) steps instead of O(n^2).
    """

    def reduce_prefix(array: Column, count: Column, initial: Column) -> Column:
        return F.aggregate(F.slice(array, 1, count), initial, combine)

    def scan_block(block: Column, initial: Column) -> Column:
        return let(
            F.struct(block.alias("values"), initial.alias("carried")),
            lambda state: F.transform(
                state["values"],
                lambda _, i: reduce_prefix(state["values"], i, state["carried"]),
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: F.aggregate(block, zero, combine)),
            lambda totals: F.transform(
                blocks,
                lambda block, i: scan_block(block, reduce_prefix(totals, i, zero)),
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = F.floor(F.sqrt(F.size(array))).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(array), block_size),
            lambda start: F.slice(array, start, block_size),
        )

    zero = F.lit(0).cast("long")
    return F.flatten(
        let(
            let(F.array_append(values.cast("array<long>"), zero), split_into_blocks),
            scan_all_blocks,
        )
    )


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of `values`, with a leading 0."""
    return prefix_scan(values, lambda total, value: total + value)
