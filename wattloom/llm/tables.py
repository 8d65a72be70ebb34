"""Materialized intermediate tables that survive executor loss, and skew-resistant joins against them."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from wattloom.operators.joins import broadcast_or_salted_join
from wattloom.sources.files import materialize, new_scratch_folder

_ROWS_PER_FILE = 100_000


class MaterializedResult:
    """A DataFrame that is eagerly computed and written to the shared scratch folder. ``rows`` reads it back.

    For a narrow aggregate of bounded size, pass ``max_rows`` to coalesce it to only as many write tasks as needed.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        df: DataFrame,
        name: str,
        max_rows: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        if max_rows is not None:
            df = df.coalesce(max_rows // _ROWS_PER_FILE + 1)
        self.rows = materialize(df, new_scratch_folder(df.sparkSession, name), options)

    @cached_property
    def count(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def join_to(
        self,
        df: DataFrame,
        join_key: str,
        salt_by: str,
        how: str = "left",
        *,
        columns: Sequence[str] = ("*",),
        width: float = 1,
    ) -> DataFrame:
        """Join ``df`` to the given ``columns`` of this table, using a broadcast join if it is small, else a salted join.

        ``width`` is the size of one row relative to a narrow row, and scales the row count used for that decision.
        """
        return broadcast_or_salted_join(
            df,
            self.rows.selectExpr(*columns),
            [join_key],
            self.count * width,
            salt_by,
            how,
        )
