"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a corpus.

A byte is predicted from the longest context in which it was observed. Each longer context first encodes an escape,
whose count is the number of distinct bytes it predicts (method C). Bytes predicted by a longer context are excluded
from shorter ones. After an escape from the empty context, all remaining bytes are equally likely. A text's code length
in bits is its score times -log2(10). Scoring does not update the model, so documents are scored independently.
See ``adaptive_ppm`` for the variant that updates the model while encoding a text.

The trie is stored as a table with one row per context, so it need not fit on a single machine. A key packs a context
and the byte that follows it into one integer, oldest byte first.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.llm.additive_models import AdditiveModel, KeyExtractor, count_keys
from wattloom.llm.batches import utf8_bytes
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import Hashes, sliding_uint64
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import salted_join

# This byte never occurs in UTF-8, so it serves as both start-of-text padding and the end-of-text symbol.
BOUNDARY_SYMBOL = 0xFF

ALPHABET_SIZE = 256
_MAX_ORDER = 6


def _extract_keys(texts: pa.Array, order: int, fold_case: bool) -> Hashes:
    """Pack each byte of each text, and its end-of-text symbol, into a key with the preceding ``order`` bytes."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts) if fold_case else texts)
    text_indices = np.arange(len(offsets))
    padded = np.insert(data, np.repeat(offsets, order), BOUNDARY_SYMBOL)
    keys = sliding_uint64(padded, ">")[:-order] >> 8 * (7 - order)
    padding_indices = (offsets + order * text_indices)[1:, None] - np.arange(1, order)
    return Hashes(np.delete(keys, padding_indices.ravel()), offsets + text_indices)


def make_byte_key_extractor(order: int, fold_case: bool) -> KeyExtractor:
    """Return a function that converts texts to keys with contexts of ``order`` bytes."""
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    return partial(_extract_keys, order=order, fold_case=fold_case)


def _with_contexts(keys: DataFrame, order: int) -> DataFrame:
    """Explode each key into a ``symbol`` and ``context`` per ``depth``. A leading 1 bit encodes the context length."""
    with_depths = with_columns(keys, {"depth": f"explode(sequence(0, {order}))"})
    leading_bit = "shiftleft(1L, 8 * depth)"
    return with_columns(
        with_depths,
        {
            "context": f"shiftright(key, 8) % {leading_bit} + {leading_bit}",
            "symbol": "smallint(key & 255)",
        },
    )


@dataclass(frozen=True)
class PpmModel(AdditiveModel):
    """A byte-level PPM model with contexts of up to ``order`` bytes."""

    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, *, fold_case: bool = True
    ) -> "PpmModel":
        """Fit the model by counting each byte in its context. ``fold_case`` lowercases ASCII letters.

        Null texts are treated as empty, and duplicates are counted each time. With no input, all bytes are equally
        likely.
        """
        key_extractor = make_byte_key_extractor(order, fold_case)
        weight_expr = (
            "log10(count / sum(count + 1) OVER (PARTITION BY shiftright(key, 8)))"
        )
        table = MaterializedResult(
            with_columns(count_keys(docs, key_extractor), {"weight": weight_expr}),
            "byte-counts",
        )
        return cls(key_extractor, table, "weight", order)

    def trie(self) -> DataFrame:
        """Return each observed ``context`` with its ``children``: at most 256 (``symbol``, ``count``) pairs."""
        edges = aggregate(
            _with_contexts(self.table.rows, self.order),
            ["context", "symbol"],
            {"count": "sum(count)"},
        )
        return aggregate(
            edges, ["context"], {"children": "collect_list(struct(symbol, count))"}
        )

    def weigh_unknown(self, keys: DataFrame) -> DataFrame:
        """Score unseen keys by backing off to the longest context that predicts the byte, with one term per context.

        A context's symbols include those of all its longer contexts, so the next longer one determines the exclusions.
        """
        contexts = _with_contexts(
            aggregate(keys, ["row", "key"], {"times": "count(*)"}), self.order
        )
        nodes = salted_join(contexts, self.trie(), ["context"], "row, key", "left")
        nodes = with_columns(nodes, {"children": "coalesce(children, array())"})
        excluded_expr = (
            "lag(children.symbol) OVER (PARTITION BY row, key ORDER BY depth DESC)"
        )
        path = with_columns(
            nodes, {"excluded": f"coalesce({excluded_expr}, array())"}
        ).where("NOT array_contains(excluded, symbol)")
        path = with_columns(
            path,
            {
                "offered": "filter(children, child -> NOT array_contains(excluded, child.symbol))"
            },
        )
        path = with_columns(
            path,
            {"own": "get(filter(offered, child -> child.symbol = symbol), 0).count"},
        )
        total_expr = "aggregate(offered, 0L, (total, child) -> total + child.count + 1)"
        probability_expr = (
            f"if(size(offered) = 0, 1, coalesce(own, size(offered)) / {total_expr})"
        )
        num_unseen_expr = (
            f"if(depth = 0 AND own IS NULL, {ALPHABET_SIZE} - size(children), 1)"
        )
        return path.selectExpr(
            "row", f"times * log10({probability_expr} / {num_unseen_expr}) AS weight"
        )
