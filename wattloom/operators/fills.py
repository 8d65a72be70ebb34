"""Fill gaps in a series from its nearest non-null values.

Each series is one window partition. Reduce it to one row per time step first, so that the partition size is
bounded by the time range, however many duplicate rows were delivered.
"""

from collections.abc import Iterable, Mapping, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.functions.numeric import null_safe_midpoint
from wattloom.functions.sql import literal, window_clause, quote
from wattloom.operators.columns import with_columns, get_float_columns, project
from wattloom.operators.spines import extend_spine


class FillDirection(Enum):
    """The direction in which nulls are filled. ``NEAREST`` fills a whole gap with the mean of its two neighbours."""

    NOWHERE = auto()
    FORWARD = auto()
    BACKWARD = auto()
    NEAREST = auto()


class FillSpec(NamedTuple):
    """The source column and fill direction of an output column."""

    column: str
    direction: FillDirection

    def expression(self, value_expr: str) -> str:
        """Build a SQL expression that returns ``value_expr``, or the fill value if it is null."""
        before = quote(f"_before_{self.column}")
        after = quote(f"_after_{self.column}")
        fill_value = {
            FillDirection.NOWHERE: "NULL",
            FillDirection.FORWARD: before,
            FillDirection.BACKWARD: after,
            FillDirection.NEAREST: null_safe_midpoint(before, after),
        }[self.direction]
        return f"coalesce({value_expr}, {fill_value})"


def build_in_place_fills(
    columns: Iterable[str], direction: FillDirection
) -> dict[str, FillSpec]:
    """Build fill specs that overwrite the given columns."""
    return {name: FillSpec(name, direction) for name in columns}


def _nearest_non_null_exprs(
    keys: Sequence[str], order_by: str, fills: Mapping[str, FillSpec]
) -> dict[str, str]:
    """Build window expressions for the last non-null value up to each row and the next after it, sharing one sort."""
    running_window = window_clause(keys, order_by, "ROWS UNBOUNDED PRECEDING")
    ordered_window = window_clause(keys, order_by)
    neighbours = {}
    for column, direction in fills.values():
        if direction is not FillDirection.NOWHERE:
            neighbours[f"_before_{column}"] = (
                f"last({quote(column)}) IGNORE NULLS {running_window}"
            )
            neighbours[f"_after_{column}"] = (
                f"lead({quote(column)}) IGNORE NULLS {ordered_window}"
            )
    return neighbours


def fill_gaps(
    df: DataFrame, keys: Sequence[str], order_by: str, fills: Mapping[str, FillSpec]
) -> DataFrame:
    """Fill nulls within each key's series. Non-null values are unchanged, and no rows are added."""
    fill_exprs = {
        name: spec.expression(quote(spec.column)) for name, spec in fills.items()
    }
    with_neighbours = with_columns(df, _nearest_non_null_exprs(keys, order_by, fills))
    return project(
        with_neighbours, [], {name: quote(name) for name in df.columns} | fill_exprs
    )


def fill_nearest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill each gap with the mean of its non-null neighbours, or with the only neighbour at either end of a series.

    By default all floating-point columns are filled.
    """
    columns = get_float_columns(df, [*keys, order_by]) if columns is None else columns
    return fill_gaps(
        df, keys, order_by, build_in_place_fills(columns, FillDirection.NEAREST)
    )


def complete_series(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    fills: Mapping[str, FillSpec],
    last_step: str | None = None,
) -> DataFrame:
    """Densify each series to every integer ``step`` from its first to its last, filling gaps in the same pass.

    ``last_step`` is a SQL expression that extends the series beyond its last row. Columns not in ``fills``
    are copied from the row before the gap, including nulls. Each row is exploded over the gap that follows
    it, which avoids building, shuffling and joining a separate spine.
    """
    step_col = quote(step)
    gap_end = f"coalesce(lead({step_col}) {window_clause(keys, step)} - 1, {last_step or step_col})"
    with_neighbours = with_columns(
        df, _nearest_non_null_exprs(keys, step, fills) | {"_gap_end": gap_end}
    )
    dense = extend_spine(with_neighbours, "_step", f"sequence({step_col}, _gap_end)")
    fill_exprs = {
        name: spec.expression(f"if(_step = {step_col}, {quote(spec.column)}, NULL)")
        for name, spec in fills.items()
    }
    return project(
        dense,
        [],
        {name: quote(name) for name in df.columns} | {step: "_step"} | fill_exprs,
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float], flag: str | None = None
) -> DataFrame:
    """Replace nulls with constant defaults. The optional ``flag`` column marks rows where a default was used."""
    fill_exprs = {
        name: f"coalesce({quote(name)}, {literal(value)})"
        for name, value in defaults.items()
    }
    if flag:
        fill_exprs[flag] = (
            " OR ".join(f"{quote(name)} IS NULL" for name in defaults) or "false"
        )
    return with_columns(df, fill_exprs)
