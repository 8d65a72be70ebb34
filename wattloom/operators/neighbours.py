"""Grid operations that depend on each cell's four adjacent neighbours.

The grid is partitioned into square patches, each padded with a halo of cells copied from adjacent patches. A task
holds one patch for one timestamp rather than the whole grid, and results do not depend on the patch boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions.sql import array, window_clause, quote
from wattloom.keys import CELL
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import union_by_name
from wattloom.operators.spines import extend_spine, build_key_spine
from wattloom.sources.files import materialize

FILLED_AT = "filled_at"

_PATCH_KEYS = ("_patch_row", "_patch_col")


@dataclass(frozen=True)
class PatchLayout:
    """Partitioning of a grid of ``shape`` into ``size`` x ``size`` patches, each with a halo ``halo`` cells wide."""

    shape: tuple[int, int]
    size: int
    halo: int

    def assign(self, cells_df: DataFrame) -> DataFrame:
        """Replicate each row to every patch whose interior or halo contains its cell."""
        for patch_key, cell_key, length in zip(_PATCH_KEYS, CELL, self.shape):
            first_patch = f"int(greatest({cell_key} - {self.halo}, 0) div {self.size})"
            last_patch = (
                f"int(least({cell_key} + {self.halo}, {length - 1}) div {self.size})"
            )
            cells_df = extend_spine(
                cells_df, patch_key, f"sequence({first_patch}, {last_patch})"
            )
        return cells_df

    def list_for(self, layers_df: DataFrame) -> DataFrame:
        """Replicate each row to every patch in the grid."""
        for patch_key, length in zip(_PATCH_KEYS, self.shape):
            layers_df = extend_spine(
                layers_df,
                patch_key,
                f"CAST({array(range(ceil(length / self.size)))} AS array<int>)",
            )
        return layers_df

    @property
    def is_own(self) -> str:
        """SQL predicate that is true for rows in the patch interior and false for halo rows."""
        return " AND ".join(
            f"{patch_key} = {cell_key} div {self.size}"
            for patch_key, cell_key in zip(_PATCH_KEYS, CELL)
        )


def compute_neighbour_means(
    cells_df: DataFrame,
    layer_keys: Sequence[str],
    measures: Sequence[str],
    shape: tuple[int, int],
    patch_size: int = 64,
) -> DataFrame:
    """Return one row per cell and measure with its ``value`` and the mean of its non-null neighbours (``around``).

    ``layer_keys`` are the columns that identify one grid of values, which may have missing cells. The
    ``position`` column is the measure's index in ``measures``.
    """
    layout = PatchLayout(shape, patch_size, halo=1)
    keys = [*layer_keys, *CELL]
    replicated_df = layout.assign(
        project(cells_df, keys, {"_values": array(map(quote, measures))})
    )

    neighbour_exprs = {}
    for order_col, partition_col in (CELL, reversed(CELL)):
        window = window_clause([partition_col, *layer_keys, *_PATCH_KEYS], order_col)
        for function in ("lag", "lead"):
            is_adjacent = f"abs({function}({order_col}) {window} - {order_col}) = 1"
            neighbour_exprs[f"_{function}_{order_col}"] = (
                f"if({is_adjacent}, {function}(_values) {window}, NULL)"
            )
    neighbours_df = with_columns(
        replicated_df.repartition(*layer_keys, *_PATCH_KEYS), neighbour_exprs
    ).where(layout.is_own)

    sum_expr = " + ".join(f"coalesce({name}[position], 0D)" for name in neighbour_exprs)
    count_expr = " + ".join(f"nvl2({name}[position], 1, 0)" for name in neighbour_exprs)
    exploded_df = neighbours_df.selectExpr(
        "*", "posexplode(_values) AS (position, value)"
    )
    return project(
        exploded_df,
        [*keys, "position", "value"],
        {"around": f"try_divide({sum_expr}, {count_expr})"},
    )


def _fill_array_from_neighbours(values: np.ndarray, max_sweeps: int) -> np.ndarray:
    """Fill NaNs in a ``[row][column][measure]`` array in place and return the last sweep that filled each cell.

    The outermost rows and columns are padding and remain NaN.
    """
    filled_at = np.zeros(values.shape[:2], np.int32)
    rows, columns, measures = np.nonzero(np.isnan(values[1:-1, 1:-1]))
    missing_indices = np.stack([rows + 1, columns + 1, measures])
    for sweep in range(1, max_sweeps + 1):
        row, column, measure = missing_indices
        neighbours = np.stack(
            [
                values[row + i, column + j, measure]
                for i, j in ((-1, 0), (1, 0), (0, -1), (0, 1))
            ]
        )
        valid_counts = np.count_nonzero(~np.isnan(neighbours), axis=0)
        is_fillable = valid_counts > 0
        if not is_fillable.any():
            break
        values[tuple(missing_indices[:, is_fillable])] = (
            np.nansum(neighbours[:, is_fillable], axis=0) / valid_counts[is_fillable]
        )
        filled_at[row[is_fillable], column[is_fillable]] = sweep
        missing_indices = missing_indices[:, ~is_fillable]
    return filled_at


def _sweep_patches(
    cells_df: DataFrame,
    layers_df: DataFrame,
    measures: Sequence[str],
    layout: PatchLayout,
    completed_sweeps: int,
) -> DataFrame:
    """Run up to ``layout.halo`` fill sweeps on each layer and return all of its cells."""
    layer_keys = layers_df.columns
    output_schema = project(
        cells_df, [*layer_keys, *CELL, *measures, FILLED_AT], {}
    ).schema
    shape = np.array(layout.shape)
    size = layout.size
    halo = layout.halo

    def fill_patch(patch: pa.Table) -> pa.Table:
        start = np.array([patch[name][0].as_py() for name in _PATCH_KEYS]) * size
        stop = np.minimum(start + size, shape)
        origin = np.maximum(start - halo, 0) - 1
        padded_shape = np.minimum(stop + halo, shape) + 1 - origin

        rows = patch.filter(patch[FILLED_AT].is_valid())
        input_indices = tuple(
            rows[name].to_numpy() - offset for name, offset in zip(CELL, origin)
        )
        values = np.full((*padded_shape, len(measures)), np.nan)
        values[input_indices] = np.column_stack(
            [rows[name].to_numpy() for name in measures]
        )
        filled_at = np.zeros(padded_shape, np.int32)
        filled_at[input_indices] = rows[FILLED_AT].to_numpy()
        pass_filled_at = _fill_array_from_neighbours(values, halo)
        filled_at = np.where(
            pass_filled_at > 0, pass_filled_at + completed_sweeps, filled_at
        )

        positions = np.mgrid[start[0] : stop[0], start[1] : stop[1]].reshape(2, -1)
        interior_indices = tuple(positions - origin[:, None])
        return pa.table(
            {name: pa.repeat(patch[name][0], positions.shape[1]) for name in layer_keys}
            | dict(zip(CELL, positions.astype(np.int32)))
            | {
                name: pa.array(column, from_pandas=True)
                for name, column in zip(measures, values[interior_indices].T)
            }
            | {FILLED_AT: filled_at[interior_indices]}
        )

    # Add a placeholder row per patch so that patches with no input cells are still processed.
    replicated_df = union_by_name([layout.assign(cells_df), layout.list_for(layers_df)])
    return replicated_df.groupBy(*layer_keys, *_PATCH_KEYS).applyInArrow(
        fill_patch, output_schema.toNullable()
    )


def fill_from_neighbours(
    cells_df: DataFrame,
    layers_df: DataFrame,
    measures: Sequence[str],
    layout: PatchLayout,
    checkpoint_dir: str,
) -> DataFrame:
    """Iteratively fill nulls from neighbouring cells until no more can be filled.

    Each sweep replaces a null with the mean of its non-null neighbours, using their values from before the sweep.
    ``filled_at`` is the last sweep that filled a value in the row, or 0 if none did. ``layers_df`` holds the keys
    of the grids to fill, and the result has one row for every cell of those grids.

    Values propagate one cell per sweep, so a patch can run ``layout.halo`` sweeps independently in one pass. Each
    pass is materialized under ``checkpoint_dir``, and only layers that have not converged enter the next pass.
    """
    layer_keys = layers_df.columns
    pending_df = project(cells_df, [*layer_keys, *CELL, *measures], {FILLED_AT: "0"})
    converged_dfs, completed_sweeps = [], 0
    while True:
        filled_df = _sweep_patches(
            pending_df, layers_df, measures, layout, completed_sweeps
        )
        completed_sweeps += layout.halo
        filled_df = materialize(
            filled_df, f"{checkpoint_dir}/after-{completed_sweeps}-sweeps"
        )

        layers_df = build_key_spine(
            filled_df.where(f"{FILLED_AT} = {completed_sweeps}"), layer_keys
        )
        if layers_df.isEmpty():
            return union_by_name([*converged_dfs, filled_df])
        converged_dfs.append(filled_df.join(layers_df, layer_keys, "left_anti"))
        pending_df = filled_df.join(layers_df, layer_keys, "left_semi")
