"""Spines: key-only tables that list the rows another table must have."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import quote, quote_all
from wattloom.functions.times import add_hours
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project


def build_key_spine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys`` in ``df``."""
    return df.selectExpr(*map(quote, keys)).distinct()


def extend_spine(spine_df: DataFrame, output_col: str, array_expr: str) -> DataFrame:
    """Add a dimension by exploding ``array_expr``, which may vary by row, into ``output_col``."""
    return with_columns(spine_df, {output_col: f"explode({array_expr})"})


def add_time_axis(
    spine_df: DataFrame, start_expr: str, n_hours: int, step_col: str, time_col: str
) -> DataFrame:
    """Add hourly rows from ``start_expr``, with a zero-based index in ``step_col`` and a timestamp in ``time_col``."""
    steps_df = extend_spine(spine_df, step_col, f"sequence(0, {n_hours - 1:d})")
    return with_columns(steps_df, {time_col: add_hours(start_expr, quote(step_col))})


def align_to_spine(
    df: DataFrame, spine_df: DataFrame, order_by: str | None = None
) -> DataFrame:
    """Return one row per distinct spine key, with nulls for keys missing from ``df``. Other keys are dropped.

    Duplicate keys in ``df`` resolve to the row with the lowest ``order_by``. Without ``order_by``, a duplicate
    fails the job at execution time and the error reports the key. The tables are unioned and aggregated rather than
    joined, so only one shuffle is needed.
    """
    keys = spine_df.columns
    order_expr = quote(order_by) if order_by else "0"
    unioned_df = with_columns(df, {"_order": order_expr}).unionByName(
        with_columns(spine_df, {"_wanted": "true"}), allowMissingColumns=True
    )
    value_cols = [name for name in df.columns if name not in (*keys, order_by)]
    value_aggs = {name: f"min_by({quote(name)}, _order)" for name in value_cols}
    merged_df = aggregate(
        unioned_df,
        keys,
        value_aggs | {"_wanted": "bool_or(_wanted)", "_copies": "count(_order)"},
    )
    if not order_by:
        error_message_expr = f"'repeated key ' || to_json(struct({quote_all(keys)}))"
        merged_df = merged_df.where(
            f"assert_true(_copies < 2, {error_message_expr}) IS NULL"
        )
    return project(merged_df.where("_wanted"), [*keys, *value_cols], {})
