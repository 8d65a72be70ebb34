"""Donor imputation: fill or overwrite measures from a designated substitute, such as another region or station."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions import vectors
from wattloom.functions.sql import array, literal, quote
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, prefix_columns, project
from wattloom.operators.spines import extend_spine


def pack_and_fill_from_donors(
    df: DataFrame,
    entity_col: str,
    group_keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    donors: Mapping[int, int],
    may_lend: str = "true",
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Pack each entity's short series into one row per group, filling a recipient's gaps from its donor.

    Each of ``columns`` holds vectors of measures, and becomes a map from ``time_col`` to the non-null vectors.
    ``donors`` maps recipients to donors, both values of ``entity_col``. Only donor rows that satisfy the predicate
    ``may_lend`` are used. A recipient with no rows of its own still gets an output row, and imputation is not
    transitive. The donor rows are replicated before the shuffle that packing already requires, so they add no
    extra shuffle.

    If ``df`` holds only partial vectors, ``combine`` must merge them into one row containing ``columns`` for each
    value of the keys passed to it. It can reuse the same shuffle.
    """
    entity = quote(entity_col)
    recipient_exprs = [
        f"if({entity} = {literal(d)} AND {may_lend}, {literal(r)}, NULL)"
        for r, d in donors.items()
        if r != d
    ]
    candidates = extend_spine(df, "_to", array([entity, *recipient_exprs])).where(
        "_to IS NOT NULL"
    )
    candidates = with_columns(
        candidates, {entity_col: "_to", "_lent": f"_to <> {entity}"}
    )
    if combine:
        candidates = combine(candidates, [*group_keys, entity_col, "_lent", time_col])

    def pack_column(name: str, condition: str) -> str:
        return vectors.pack_series(
            quote(time_col), quote(name), f"{condition} AND {quote(name)} IS NOT NULL"
        )

    fill_exprs = {
        name: vectors.coalesce_series(
            pack_column(name, "NOT _lent"), pack_column(name, "_lent")
        )
        for name in columns
    }
    return aggregate(candidates, [*group_keys, entity_col], fill_exprs)


def overwrite_from_donors(
    df: DataFrame,
    entity_cols: Sequence[str],
    group_keys: Sequence[str],
    donors: Mapping[tuple, tuple],
    measures: Sequence[str],
    flag: str,
    recipient_filter: str = "true",
) -> DataFrame:
    """Overwrite each recipient's measures with its donor's non-null values for the same ``group_keys``.

    ``donors`` maps recipients to donors, both tuples of ``entity_cols`` values. No rows are added, and only
    rows that satisfy ``recipient_filter`` are updated. The ``flag`` column indicates whether any value came
    from a donor.
    """
    join_keys = [*group_keys, *entity_cols]
    if not donors:
        return project(df, df.columns, {flag: "false"})

    def build_entity_filter(values: tuple) -> str:
        return " AND ".join(
            f"{quote(name)} = {literal(value)}"
            for name, value in zip(entity_cols, values)
        )

    recipient_exprs = [
        f"if({build_entity_filter(d)}, {array(map(literal, r))}, NULL)"
        for r, d in donors.items()
    ]
    donor_df = df.where(" OR ".join(map(build_entity_filter, donors.values())))
    donor_df = extend_spine(donor_df, "_to", array(recipient_exprs)).where(
        "_to IS NOT NULL"
    )
    donor_df = project(
        donor_df,
        [*group_keys, *measures],
        {name: f"_to[{i}]" for i, name in enumerate(entity_cols)},
    )
    joined = df.join(prefix_columns(donor_df, "_lent_", join_keys), join_keys, "left")

    donor_values = {
        name: f"if({recipient_filter}, {quote(f'_lent_{name}')}, NULL)"
        for name in measures
    }
    overwrite_exprs = {
        name: f"coalesce({donor_values[name]}, {quote(name)})" for name in measures
    }
    has_donor_value = f"coalesce({', '.join(donor_values.values())}) IS NOT NULL"
    return project(
        joined,
        [],
        {name: quote(name) for name in df.columns}
        | overwrite_exprs
        | {flag: has_donor_value},
    )
