"""Handle schema drift by coercing Arrow columns to a declared schema. Values that can't be cast losslessly become null.

Common type changes use vectorized Arrow conversions. The rest, such as numbers stored as strings or decimals, fall
back to Python, which converts each distinct value once if Arrow can deduplicate the type.
"""

from decimal import Decimal, InvalidOperation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ruckmart.runtime import register_module_by_value

register_module_by_value(__name__)

Values = pa.Array | pa.ChunkedArray

_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
# Bounds of the years 1 to 9999, in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def conform(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Coerce `table` to `schema` by column name, filling missing columns with nulls and dropping extra ones."""
    column_indices = {
        name: index for index, name in reversed(list(enumerate(table.column_names)))
    }
    columns = [
        (
            _coerce_column(table.column(column_indices[field.name]), field.type)
            if field.name in column_indices
            else pa.nulls(table.num_rows, field.type)
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def _coerce_column(column: Values, target: pa.DataType) -> Values:
    if pa.types.is_dictionary(column.type):
        column = column.cast(column.type.value_type)
    if pa.types.is_floating(column.type):
        column = column.cast(pa.float64())
        column = pc.if_else(pc.is_nan(column), None, column)
    if (
        column.type == target
        or pa.types.is_null(column.type)
        or (_is_text(column.type) and _is_text(target))
    ):
        return column.cast(target)
    if _is_number(column.type) and _is_number(target):
        return _coerce_numbers(column, target)
    if _is_list(column.type) and _is_list(target):
        return pa.chunked_array(
            [_coerce_lists(chunk, target) for chunk in _chunks(column)], target
        )
    if _is_text(target) and (formatted := _format_as_text(column)) is not None:
        return formatted
    return _coerce_values(column, target)


def _is_number(data_type: pa.DataType) -> bool:
    return pa.types.is_integer(data_type) or pa.types.is_floating(data_type)


def _is_text(data_type: pa.DataType) -> bool:
    return data_type in (pa.string(), pa.large_string(), pa.string_view())


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _chunks(column: Values) -> list[pa.Array]:
    return column.chunks if isinstance(column, pa.ChunkedArray) else [column]


def _coerce_numbers(column: Values, target: pa.DataType) -> pa.Array:
    """Cast numbers, nulling those that don't round-trip. A round trip can hide overflow, so also check the range."""
    numbers = np.asarray(column.fill_null(0))
    with np.errstate(invalid="ignore"):
        converted = numbers.astype(target.to_pandas_dtype())
        is_lossless = (converted.astype(numbers.dtype) == numbers) & (
            (converted < 0) == (numbers < 0)
        )
    for int_values, float_values in ((numbers, converted), (converted, numbers)):
        if float_values.dtype.kind == "f":
            is_lossless &= float_values < float(np.iinfo(int_values.dtype).max + 1)
    return pa.array(
        converted, target, mask=~(is_lossless & np.asarray(column.is_valid()))
    )


def _coerce_lists(lists: pa.Array, target: pa.ListType) -> pa.ListArray:
    offsets = np.concatenate(
        [[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))]
    ).astype(np.int32)
    items = pa.chunked_array(
        _chunks(_coerce_column(lists.flatten(), target.value_type)), target.value_type
    )
    return pa.ListArray.from_arrays(
        offsets, items.combine_chunks(), target, mask=lists.is_null()
    )


def _format_as_text(column: Values) -> Values | None:
    """Format numbers, dates and timestamps (UTC, second precision) as strings. Return None for other types."""
    if pa.types.is_integer(column.type):
        return column.cast(pa.string())
    if pa.types.is_floating(column.type):
        return pc.coalesce(
            _coerce_numbers(column, pa.int64()).cast(pa.string()),
            column.cast(pa.string()),
        )
    if pa.types.is_date32(column.type):
        return pc.utf8_slice_codeunits(
            _format_as_text(column.cast(pa.timestamp("s"))), 0, len("YYYY-MM-DD")
        )
    if pa.types.is_timestamp(column.type):
        seconds = (
            np.asarray(column.cast(pa.int64()).fill_null(0))
            // _TICKS_PER_SECOND[column.type.unit]
        )
        in_range = (
            np.asarray(column.is_valid())
            & (seconds >= _FIRST_SECOND)
            & (seconds <= _LAST_SECOND)
        )
        return pa.array(seconds, pa.timestamp("s"), mask=~in_range).cast(pa.string())
    return None


def _coerce_values(column: Values, target: pa.DataType) -> Values:
    try:
        distinct = pc.unique(column)
        indices = pc.index_in(column, distinct)
    except pa.ArrowNotImplementedError:
        distinct, indices = column, np.arange(len(column))
    return pa.array(
        [_fit_value(_python_value(scalar), target) for scalar in distinct], target
    ).take(indices)


def _python_value(scalar: pa.Scalar) -> object:
    try:
        return scalar.as_py()
    except (OverflowError, ValueError):
        return None


def _fit_value(value: object, target: pa.DataType) -> object:
    if pa.types.is_list(target):
        return (
            [_fit_value(item, target.value_type) for item in value]
            if isinstance(value, list)
            else None
        )
    if value is None or isinstance(value, list | dict):
        return None
    return _coerce_number(value, target) if _is_number(target) else _coerce_text(value)


def _coerce_number(value: object, target: pa.DataType) -> int | float | None:
    try:
        number = Decimal(value)
    except (InvalidOperation, TypeError, ValueError):
        return None
    if not number.is_finite():
        return None
    if pa.types.is_integer(target):
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )
    float_value = float(number)
    return (
        float_value
        if number
        == Decimal(float_value if isinstance(value, int) else repr(float_value))
        else None
    )


def _coerce_text(value: object) -> str | None:
    if isinstance(value, bytes):
        try:
            return value.decode()
        except UnicodeDecodeError:
            return None
    return str(value)
