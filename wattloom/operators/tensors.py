"""Operators that pack long-format rows into nested arrays.

Array positions come from sort order, so the input must be dense: a missing value must be a null, not a missing row.
Each group is collected into a single value, so group by a fixed-size unit such as a tile.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import array, quote
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import project


def stack_agg_expr(value_expr: str, order_by: str, where: str = "true") -> str:
    """Build an aggregate expression that stacks a group's values along a new first axis, preserving nulls."""
    entry_expr = f"named_struct('position', {order_by}, 'value', {value_expr})"
    return f"sort_array(collect_list({entry_expr}) FILTER (WHERE {where})).value"


def pack_grid(
    df: DataFrame,
    keys: Sequence[str],
    axis_cols: Sequence[str],
    cell_expr: str,
    output_col: str,
) -> DataFrame:
    """Pack the values of ``cell_expr`` into one ``[row][column]`` matrix per key.

    ``axis_cols`` names the row and column indices, which must be consecutive non-negative integers.
    """
    row, column = map(quote, axis_cols)
    packed_df = aggregate(
        df,
        keys,
        {
            "_cells": stack_agg_expr(
                cell_expr, f"shiftleft(bigint({row}), 32) + {column}"
            ),
            "_width": f"max({column}) - min({column}) + 1",
        },
    )
    matrix_expr = "transform(sequence(1, size(_cells), _width), start -> slice(_cells, start, _width))"
    return project(packed_df, keys, {output_col: matrix_expr})


def window_slice_expr(array_expr: str, centre: str | int, radius: int) -> str:
    """Build an expression that slices an array to the elements within ``radius`` of the zero-based ``centre``."""
    return f"slice({array_expr}, {centre} - {radius:d} + 1, {2 * radius + 1:d})"


def sliding_windows_expr(array_expr: str, centres: Iterable[int], radius: int) -> str:
    """Build an expression that stacks the windows around each of ``centres`` along a new first axis."""
    return array(window_slice_expr(array_expr, centre, radius) for centre in centres)


def has_shape_expr(tensor: str, shape: Sequence[str | int]) -> str:
    """Build a predicate that checks that every level of a nested array has the length given in ``shape``."""
    length, *inner_shape = shape
    predicate = f"size({tensor}) <=> {length}"
    if inner_shape:
        element = f"axis_{len(inner_shape)}"
        predicate += f" AND forall({tensor}, {element} -> {has_shape_expr(element, inner_shape)})"
    return f"({predicate})"


def flatten_expr(tensor: str, rank: int) -> str:
    """Build an expression that flattens a nested array with ``rank`` axes to one dimension."""
    return "flatten(" * (rank - 1) + tensor + ")" * (rank - 1)
