"""Row-preserving lookup joins, salting for skewed keys, and broadcast size checks."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.functions.sql import array, quote, quote_all
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.partitions import gather

# The maximum row count for broadcasting a narrow table. The default is about 100 MB as a hash table.
BROADCAST_ROWS_SETTING = "spark.wattloom.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

# The column that identifies a row's salt bucket, and the target maximum number of rows per bucket.
SALT_COLUMN = "_piece"
ROWS_PER_PIECE = 10_000


class PeriodSlot(NamedTuple):
    """A zero-based index column over the few slots of a period, such as the hours of a day."""

    column: str
    size: int


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, max_rows: float) -> bool:
    """Return whether a narrow table with at most ``max_rows`` rows is within the broadcast threshold."""
    return max_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_bounded(df: DataFrame, max_rows: float) -> DataFrame:
    """Hint a broadcast join if the upper bound ``max_rows`` is within the threshold, otherwise a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df, max_rows) else "merge")


def collect_if_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Count a DataFrame, and collect it if it is small enough to broadcast, so that later plans do not recompute it.

    Returns the DataFrame and its row count. A larger DataFrame is returned unchanged and stays lazy.
    """
    df.persist()
    try:
        if not fits_broadcast(df, count := df.count()):
            return df, count
        rows = df.collect() if count else []
    finally:
        df.unpersist()
    table = pa.Table.from_pylist(
        [row.asDict() for row in rows], to_arrow_schema(df.schema)
    )
    return df.sparkSession.createDataFrame(table, df.schema), count


class Salting(NamedTuple):
    """A plan for splitting hot keys into salt buckets, so that multiple lookup joins can share one partitioning.

    Adaptive query execution detects skew by compressed size, so it misses millions of near-duplicate rows, and rows
    that become wide only after the join. Salting uses row counts instead.

    Attributes:
        counted: A DataFrame that is cheap to scan and has the same keys and row IDs as the data to be salted.
        keys: The join keys shared by all lookups. Each lookup has only a few rows per key.
        row_id: The column that is hashed to assign a key's rows to salt buckets.
        hot: The keys that need more than one bucket, with their bucket counts.
        n_hot: The number of hot keys. If there are too many to broadcast, all keys get the same bucket count.
        leading: A subset of the keys by which a sort-merge lookup join leaves each partition sorted.
    """

    counted: DataFrame
    keys: Sequence[str]
    row_id: str
    hot: DataFrame
    n_hot: int
    leading: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_id: str,
        leading: Sequence[str] = (),
    ) -> "Salting":
        """Build a salting plan by counting the rows per key once."""
        key_counts = aggregate(df, keys, {"_rows": "count(*)"})
        return cls(
            df,
            keys,
            row_id,
            *collect_if_small(cls.hot_keys(key_counts, keys, "_rows")),
            leading,
        )

    @staticmethod
    def hot_keys(
        key_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        """Return the hot keys and their bucket counts, given precomputed row counts per key in ``count_col``."""
        bucket_counts = {"_pieces": f"int(ceil({quote(count_col)} / {ROWS_PER_PIECE}))"}
        return project(
            key_counts.where(f"{quote(count_col)} > {ROWS_PER_PIECE}"),
            keys,
            bucket_counts,
        )

    def _with_piece(self, df: DataFrame, salt_expr: str) -> DataFrame:
        """Add ``SALT_COLUMN``. ``salt_expr`` may reference ``_pieces``, the key's bucket count."""
        if not fits_broadcast(df, self.n_hot):
            with_bucket_counts = with_columns(
                df, {"_pieces": str(get_shuffle_partitions(df))}
            )
        elif self.n_hot:
            with_bucket_counts = df.join(
                self.hot.hint("broadcast"), list(self.keys), "left"
            ).fillna({"_pieces": 1})
        else:
            with_bucket_counts, salt_expr = df, "0"
        bucket_expr = f"xxhash64({', '.join(f'bigint({quote(key)})' for key in self.keys)}, _salt)"
        return project(
            with_columns(with_bucket_counts, {"_salt": salt_expr}),
            df.columns,
            {SALT_COLUMN: bucket_expr},
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` if it is missing. Lookup joins with this salting then share one shuffle of ``df``."""
        return (
            df
            if SALT_COLUMN in df.columns
            else self._with_piece(df, f"pmod(hash({quote(self.row_id)}), _pieces)")
        )

    def gather(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition about ``n_rows`` rows by key before an aggregation. Hot keys stay split across salt buckets."""
        if self.n_hot:
            return gather(self.deal(df), [SALT_COLUMN], n_rows).drop(SALT_COLUMN)
        return gather(df, self.keys, n_rows)

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        if fits_broadcast(lookup, self.n_hot):
            return self._with_piece(lookup, "explode(sequence(0, _pieces - 1))")
        return lookup.join(
            self.deal(self.counted).select(*self.keys, SALT_COLUMN).distinct(),
            list(self.keys),
        )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have one row per key.

    Adaptive query execution broadcasts the lookup if its runtime size is small. Otherwise this is a sort-merge join,
    and a hash of the keys is the first join key for two reasons: Spark's fast prefix sort covers only the first key,
    and a freshly aggregated lookup would be joined without a new shuffle, which prevents splitting skewed partitions.
    """
    columns = dict.fromkeys([*df.columns, *lookup.columns])
    if salting is None:
        key_hash = {"_digest": f"hash({quote_all(keys)})"}
        return project(
            with_columns(df, key_hash).join(
                with_columns(lookup, key_hash), ["_digest", *keys], "left"
            ),
            columns,
            {},
        )
    # Spark partitions by every equi-join key, which would reshuffle for each lookup. Use equality only for the salt
    # and leading keys, and match the rest with <= and >=.
    aliases = {key: f"_their_{key}" for key in (SALT_COLUMN, *keys)}
    operators = dict.fromkeys([*salting.leading, SALT_COLUMN], ["="])
    operators |= {key: ["<=", ">="] for key in keys if key not in operators}
    join_condition = F.expr(
        " AND ".join(
            f"{quote(key)} {op} {quote(aliases[key])}"
            for key in operators
            for op in operators[key]
        )
    )
    salted_lookup = salting.repeat(lookup).withColumnsRenamed(aliases)
    return project(
        salting.deal(df).join(salted_lookup, join_condition, "left"), columns, {}
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` of any size with few rows per key.

    The expression ``salt_by`` is hashed to spread a key's rows over as many salt buckets as there are shuffle
    partitions. Lookup rows are replicated only for buckets that occur, so rare keys cost no more than in a plain join.
    """
    salted = with_columns(
        df, {"_salt": f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(df)})"}
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: float,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast ``lookup`` if its size, at most ``max_rows`` narrow rows, allows it; otherwise use a salted join."""
    if fits_broadcast(lookup, max_rows):
        return df.join(lookup.hint("broadcast"), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def shift_periods(df: DataFrame, period: str, lag: int) -> DataFrame:
    """Shift every row forward by ``lag`` periods."""
    return with_columns(df, {period: f"{quote(period)} + {lag:d}"})


def join_lagged(
    df: DataFrame,
    history: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str],
    period: str,
    lag: int,
    slot: PeriodSlot,
    order_by: str,
    salting: Salting | None = None,
) -> DataFrame:
    """Add ``value_col`` from ``history`` for the same key and slot exactly ``lag`` periods earlier.

    This uses a join rather than a window, so a missing period yields null instead of an older value. Duplicate
    history rows are resolved by the lowest ``order_by``. Each period's slots are pivoted into one row before the
    join, which greatly reduces the row count. Repartition a large history by period and key first: a task that sees
    only one of a key's slots still buffers and shuffles a row wide enough for all of them.
    """
    slot_col = quote(slot.column)
    order_col = quote(order_by)
    slot_values = array(
        f"min_by({quote(value_col)}, {order_col}) FILTER (WHERE {slot_col} = {i})"
        for i in range(slot.size)
    )
    lagged = shift_periods(
        aggregate(history, [period, *keys], {value_col: slot_values}), period, lag
    )
    return with_columns(
        join_lookup(df, lagged, [period, *keys], salting),
        {value_col: f"{quote(value_col)}[{slot_col}]"},
    )


def find_missing_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``expected`` whose key does not occur in ``actual``."""
    return expected.join(actual, list(keys), "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
