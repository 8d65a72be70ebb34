"""Select, derive, rename and cast columns. Each operator is a single projection."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from wattloom.functions.numeric import finite_or_null
from wattloom.functions.sql import literal, alias_expressions, quote


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    present: Iterable[str], required: Iterable[str], table: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


def get_float_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the floating-point (measure) columns in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
        and field.name not in exclude
    ]


def project(
    df: DataFrame, columns: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return df.selectExpr(*map(quote, columns), *alias_expressions(expressions))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add the named expressions as columns, replacing existing columns of the same name in place."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    return project(
        df, [], {**{name: quote(name) for name in df.columns}, **expressions}
    )


def with_columns_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive new columns so that they are evaluated only once, at this point in the plan.

    Catalyst inlines an ordinary expression into every filter that references it, and pushes that filter below
    earlier shuffles. Wrapping the expressions in a generator prevents this.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(expressions))})))"
    )


def drop_columns(
    df: DataFrame, columns: Sequence[str], *, missing_ok: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises on an unknown name unless ``missing_ok`` is set."""
    if not missing_ok:
        require_columns(df.columns, columns)
    return df.drop(*columns)


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Add ``prefix`` to the name of every non-key column."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def select_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose names contain a match for the regular expression."""
    return project(df, filter(re.compile(pattern).search, df.columns), {})


def conform_columns(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select exactly ``keys`` and ``measures``, in that order, adding missing measures as null columns."""
    present = set(df.columns)
    return project(
        df,
        keys,
        {name: quote(name) if name in present else "double(NULL)" for name in measures},
    )


def sort_columns(df: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Reorder the columns so that ``first`` comes first, followed by the rest in code point order."""
    return project(df, [*first, *sorted(set(df.columns) - set(first))], {})


def cast_to_float(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cast every non-key column to a 32-bit float. Booleans become 0 or 1."""
    return with_columns(
        df, {name: f"float({quote(name)})" for name in df.columns if name not in keys}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that aggregates and fills only need to handle nulls."""
    return with_columns(
        df, {name: finite_or_null(quote(name)) for name in get_float_columns(df)}
    )


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as timezone-naive timestamps, skipping columns that are not in ``df``."""
    return with_columns(
        df,
        {
            name: f"to_timestamp_ntz({quote(name)})"
            for name in columns
            if name in df.columns
        },
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    exprs_by_label: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per entry of ``exprs_by_label``.

    The entry's key goes into ``label_col``, and its named expressions become the columns after it.
    All entries must define the same column names.
    """
    value_cols = list(next(iter(exprs_by_label.values())))
    stack_args = [
        arg
        for label, exprs in exprs_by_label.items()
        for arg in (literal(label), *(exprs[name] for name in value_cols))
    ]
    aliases = ", ".join(map(quote, [label_col, *value_cols]))
    return df.selectExpr(
        *map(quote, id_cols),
        f"stack({len(exprs_by_label)}, {', '.join(stack_args)}) AS ({aliases})",
    )
