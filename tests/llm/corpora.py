"""Helpers for building small test corpora. All texts are synthetic."""

import random
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tests.support import session_settings, table
from wattloom.functions.sql import literal
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import BROADCAST_ROWS_SETTING

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """digest document hash row node class bucket kept keep_id score label turn shard key count spans draw copies
    rate size item content _salt a.b""".split()


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_words(words: list[str], *positions: int) -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given positions."""
    return [
        f"new{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's internal columns."""
    return with_columns(
        df,
        {
            name: literal(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        },
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting columns from (id, text or word list) pairs."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, text_rows).coalesce(3)
    )


def disable_broadcasts(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that treats every intermediate table as too large to broadcast."""
    return session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
