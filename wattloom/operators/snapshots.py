"""Operators that compare successive snapshots of a table. Each snapshot has at most one row per key.

Periods are the distinct values of the period column in ascending order; they need not be consecutive numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import quote
from wattloom.operators.fills import complete_series
from wattloom.operators.joins import (
    broadcast_if_bounded,
    find_missing_keys,
    collect_if_small,
    shift_periods,
)
from wattloom.operators.spines import build_key_spine


def _rank_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Return each period with its rank and the maximum rank. Only distinct periods are sorted in one partition."""
    ranked_df = build_key_spine(df, [period_col]).selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {quote(period_col)}) AS _rank",
        "int(count(*) OVER ()) AS _last_rank",
    )
    return broadcast_if_bounded(*collect_if_small(ranked_df))


def carry_forward(
    df: DataFrame, keys: Sequence[str], period_col: str, origin: str
) -> DataFrame:
    """Carry each key's latest row, including its nulls, forward into every later period where the key is missing.

    ``origin`` names the output column that holds the period in which the row was delivered.
    """
    periods_df = _rank_periods(df, period_col)
    ranked_df = df.join(periods_df, period_col).withColumnRenamed(period_col, origin)
    filled_df = complete_series(
        ranked_df, keys, "_rank", fills={}, last_step="_last_rank"
    ).drop("_last_rank")
    return filled_df.join(periods_df, "_rank").drop("_rank", "_last_rank")


def find_dropped_keys(
    df: DataFrame, keys: Sequence[str], period_col: str, origin: str
) -> DataFrame:
    """Return the rows whose key is missing from the next period, with ``period_col`` set to that period.

    ``origin`` names the output column that holds the row's original period.
    """
    periods_df = _rank_periods(df, period_col).drop("_last_rank")
    ranked_df = df.join(periods_df, period_col).withColumnRenamed(period_col, origin)
    expected_df = (
        shift_periods(ranked_df, "_rank", 1).join(periods_df, "_rank").drop("_rank")
    )
    return find_missing_keys(expected_df, df, [period_col, *keys])
