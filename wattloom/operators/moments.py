"""Ranges and second moments of every column of a wide numeric table.

Aggregating hundreds of columns at once exceeds Spark's code generation limits, and unpivoting to one row per
cell costs a hash lookup per value. Instead, each partition is summarised as a NumPy matrix, and Spark merges
the partial results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions.sql import array, literal, window_clause, quote
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project

_Summary = dict[str, np.ndarray]

_COMOMENT_FIELDS = ("xx", "yy", "xy")
_COUNT_FIELDS = ("n_rows", "n")
_SUMMARY_FIELDS = (
    *_COUNT_FIELDS,
    "mean_x",
    "mean_y",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
    *_COMOMENT_FIELDS,
)

# Small enough for each chunk of the matrix to fit in the CPU cache.
_ROWS_PER_CHUNK = 512


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the batch's array column ``x`` to a matrix with one row per array, using NaN for null."""
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _compute_partition_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n, n_finite, low, high = 0, 0, np.nan, np.nan
    for x in map(_batch_to_matrix, batches):
        is_finite = np.isfinite(x)
        masked = np.where(is_finite, x, np.nan)
        n = n + len(x)
        n_finite = n_finite + is_finite.sum(0)
        low, high = np.fmin(low, np.fmin.reduce(masked)), np.fmax(
            high, np.fmax.reduce(masked)
        )
    if n:
        counts = {
            "position": np.arange(len(n_finite)),
            "n": np.full_like(n_finite, n),
            "n_known": n_finite,
        }
        bounds = {
            name: pa.array(bound.astype(float), from_pandas=True)
            for name, bound in (("low", low), ("high", high))
        }
        yield pa.RecordBatch.from_pydict(counts | bounds)


def compute_finite_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the range of each column's finite values, returning one row per ``position`` in ``columns``.

    ``n`` is the row count, ``n_known`` the number of finite values, and ``low`` and ``high`` their minimum and
    maximum. The result is empty if ``df`` is empty.
    """
    matrix = project(df, [], {"x": array(map(quote, columns))})
    partition_ranges = matrix.mapInArrow(
        _compute_partition_ranges,
        "position long, n long, n_known long, low double, high double",
    )
    merge_exprs = {
        "n": "sum(n)",
        "n_known": "sum(n_known)",
        "low": "min(low)",
        "high": "max(high)",
    }
    return aggregate(partition_ranges, ["position"], merge_exprs)


def _compute_moments(x: np.ndarray, y: np.ndarray) -> _Summary:
    """Compute the moments of each column of matrix ``x`` with vector ``y``, over the rows where both are finite."""
    both_finite = np.isfinite(x) & np.isfinite(y)[:, None]
    summary = {"n_rows": np.full(x.shape[1], len(x)), "n": both_finite.sum(0)}
    deviations = {}
    for var, values in (("x", x), ("y", y[:, None])):
        masked = np.where(both_finite, values, np.nan)
        summary[f"min_{var}"], summary[f"max_{var}"] = np.fmin.reduce(
            masked
        ), np.fmax.reduce(masked)
        summary[f"mean_{var}"] = masked.sum(
            0, dtype=float, where=both_finite
        ) / np.maximum(summary["n"], 1)
        deviations[var] = np.where(both_finite, masked - summary[f"mean_{var}"], 0)
    return summary | {
        a + b: np.einsum("ij,ij->j", deviations[a], deviations[b])
        for a, b in _COMOMENT_FIELDS
    }


def _merge_moments(left: _Summary, right: _Summary) -> _Summary:
    """Merge two partial summaries using the pairwise update of Chan, Golub and LeVeque (1979)."""
    merged = {field: left[field] + right[field] for field in _COUNT_FIELDS}
    weight = right["n"] / np.maximum(merged["n"], 1)
    delta = {var: right[f"mean_{var}"] - left[f"mean_{var}"] for var in "xy"}
    for var in "xy":
        merged[f"mean_{var}"] = left[f"mean_{var}"] + delta[var] * weight
        merged[f"min_{var}"] = np.fmin(left[f"min_{var}"], right[f"min_{var}"])
        merged[f"max_{var}"] = np.fmax(left[f"max_{var}"], right[f"max_{var}"])
    return merged | {
        a + b: left[a + b] + right[a + b] + delta[a] * delta[b] * left["n"] * weight
        for a, b in _COMOMENT_FIELDS
    }


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, _Summary] = {}
    for batch in batches:
        groups, y = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("group", "y")
        )
        x = _batch_to_matrix(batch)
        for group in np.unique(groups).tolist():
            row_indices = np.flatnonzero(groups == group)
            for chunk in np.split(
                row_indices, range(_ROWS_PER_CHUNK, len(row_indices), _ROWS_PER_CHUNK)
            ):
                summary = _compute_moments(x[chunk], y[chunk])
                summaries[group] = (
                    _merge_moments(summaries[group], summary)
                    if group in summaries
                    else summary
                )
    for group, summary in summaries.items():
        positions = np.arange(len(summary["n"]))
        fields = {
            name: pa.array(summary[name].astype(float), from_pandas=True)
            for name in _SUMMARY_FIELDS
        }
        yield pa.RecordBatch.from_pydict(
            {"group": np.full_like(positions, group), "position": positions} | fields
        )


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], against: str = "0", group: str = "0"
) -> DataFrame:
    """Compute the moments of each column (``x``) with the expression ``against`` (``y``), where both are finite.

    ``group`` is a non-null, low-cardinality integer expression. Returns one row per ``group`` and ``column_name``,
    with the finite pair count ``n``, the total row count ``n_rows``, the minimum and maximum of ``x`` and ``y``,
    and the sums of products of deviations ``xx``, ``yy`` and ``xy``.
    """
    matrix = project(
        df,
        [],
        {
            "group": f"bigint({group})",
            "y": f"double({against})",
            "x": array(map(quote, columns)),
        },
    )
    schema = ", ".join(
        [
            "group bigint",
            "position bigint",
            *(f"{name} double" for name in _SUMMARY_FIELDS),
        ]
    )
    keys = ["group", "position"]
    deltas = {
        f"gap_{var}": f"mean_{var} - try_divide(sum(n * mean_{var}) {window_clause(keys)}, sum(n) {window_clause(keys)})"
        for var in "xy"
    }
    merge_exprs = {field: f"bigint(sum({field}))" for field in _COUNT_FIELDS}
    merge_exprs |= {
        f"{stat}_{var}": f"{stat}({stat}_{var})"
        for var in "xy"
        for stat in ("min", "max")
    }
    merge_exprs |= {
        a + b: f"sum({a}{b} + n * gap_{a} * gap_{b})" for a, b in _COMOMENT_FIELDS
    }
    merged = aggregate(
        with_columns(matrix.mapInArrow(_compute_partition_moments, schema), deltas),
        keys,
        merge_exprs,
    )
    return project(
        merged,
        ["group", *merge_exprs],
        {"column_name": f"{array(map(literal, columns))}[int(position)]"},
    )
