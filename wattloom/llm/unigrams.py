"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for context-aware models.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to every text. Tokens are
identified by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.llm.additive_models import AdditiveModel, count_keys
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    Hashes,
    TokenizedTexts,
    pad_with_end_markers,
)


def _hash_tokens(texts: pa.Array) -> Hashes:
    return pad_with_end_markers(
        TokenizedTexts(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE).hashes(),
        np.ones(len(texts), int),
    )


@dataclass(frozen=True)
class UnigramModel(AdditiveModel):
    """A unigram model in which a token with count c has probability (c + 1) / (``tokens`` + vocabulary size + 1)."""

    tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens of all texts, treating null as empty. With no texts, every token has probability 1."""
        token_counts = MaterializedResult(count_keys(docs, _hash_tokens), "word-counts")
        total_tokens = token_counts.rows.selectExpr("coalesce(sum(count), 0)").first()[
            0
        ]
        return cls(
            _hash_tokens,
            token_counts,
            f"log10((count + 1) / {total_tokens + token_counts.count + 1})",
            total_tokens,
        )

    def weigh_unknown(self, keys: DataFrame) -> DataFrame:
        """Compute the weight of out-of-vocabulary tokens using a count of 0."""
        return keys.selectExpr("row", "0 AS count").selectExpr(
            "row", f"{self.weight} AS weight"
        )
