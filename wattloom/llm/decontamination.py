"""Detect benchmark items in training documents, even after edits, using rare n-gram seeds and local alignment.

1. Scan each text for the benchmark's seeds. A Bloom filter discards the other n-grams.
2. Count the distinct texts that contain each seed, and weight each item's seeds by these counts; see ``seeds``.
3. Join the hits to the seeds with positive weight. A (text, item) pair with enough evidence becomes a candidate.
4. Re-read and deduplicate only the candidate texts. Score them by Smith-Waterman alignment of the words around the
   seeds, unless too few of the item's words are present to reach the minimum similarity.

Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. ``similarity`` is
the alignment score divided by the score of a verbatim copy. Texts are never truncated. Null texts and texts without
words match nothing, on either side. IDs may be null or duplicated, as each row is evaluated by its text. Reports ignore
extra columns, while the filter preserves them. An empty corpus yields no rows, and an empty benchmark leaves all
documents clean.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.alignment import Alignment, ScoringScheme
from wattloom.llm.batches import (
    TEXT,
    VALID_TEXT,
    map_texts,
    split_batches,
    to_list_array,
)
from wattloom.llm.bloom import BloomFilter
from wattloom.llm.seeds import (
    SeedPattern,
    extract_seeds,
    select_seed_patterns,
    compute_seed_weights,
)
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import SPLIT_DROP_SYMBOLS, TokenizedTexts
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import salted_join

_CONTENT_HASH = f"xxhash64({TEXT})"
_ITEMS_PER_ROW = 1000
_LEAKS_SCHEMA = "content bigint, item bigint, similarity double, start int, end int"


class LeakSearchConfig(NamedTuple):
    """Similarity threshold, seeding and scoring settings for leak detection.

    Attributes:
        min_similarity: Minimum similarity for a match to count as a leak. The default accepts half of an item
            verbatim, or the whole item with every third word replaced.
        seed_words: Seed length in words.
        rare_pairs: A seed is rare if its distinct text count times its item count is at most this value.
        scoring: Alignment scoring scheme.
    """

    min_similarity: float = 0.5
    seed_words: int = 3
    rare_pairs: int = 50
    scoring: ScoringScheme = ScoringScheme()

    def shapes(self, n_words: int) -> list[SeedPattern]:
        """Return the seed patterns for an item with ``n_words`` words."""
        return select_seed_patterns(n_words, self.seed_words)

    def best_alignment(
        self, item_words: np.ndarray, doc_words: np.ndarray
    ) -> Alignment | None:
        """Return the best alignment around shared seeds that reaches ``min_similarity``, or None. Ties go to the first."""
        patterns = self.shapes(len(item_words))
        max_score = self.scoring.match * len(item_words)
        hashes, positions = extract_seeds(doc_words, patterns)
        hit_positions = np.unique(
            positions[np.isin(hashes, extract_seeds(item_words, patterns)[0])]
        )
        radius = len(item_words) + math.ceil(
            (1 - self.min_similarity) * max_score / self.scoring.gap
        )
        best = None
        for cluster in filter(
            len,
            np.split(
                hit_positions, np.flatnonzero(np.diff(hit_positions) > 2 * radius) + 1
            ),
        ):
            start = max(int(cluster[0]) - radius, 0)
            alignment = self.scoring.align(
                item_words,
                doc_words[start : cluster[-1] + radius],
                self.min_similarity * max_score,
            )
            if alignment and (best is None or alignment.score > best.score):
                best = Alignment(
                    alignment.score,
                    range(start + alignment.words.start, start + alignment.words.stop),
                )
        return best


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.utf8_lower(texts), SPLIT_DROP_SYMBOLS, splits_unspaced=True
    )


def _items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return the ``item`` key, hashed ``words`` and seeds (``grams``) of each distinct benchmark text that has words."""

    def extract_words_and_seeds(texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts).hashes()
        seeds = [
            extract_seeds(item, config.shapes(len(item) or 1))[0]
            for item in np.split(words.values, words.bounds[1:-1])
        ]
        return [to_list_array(*words), pa.array(seeds, pa.list_(pa.int64()))]

    distinct_texts = benchmark.selectExpr(
        f"{_CONTENT_HASH} AS item", "text"
    ).dropDuplicates(["item"])
    items = map_texts(
        distinct_texts,
        extract_words_and_seeds,
        "words array<bigint>, grams array<bigint>",
    )
    return MaterializedResult(items.where("size(words) > 0"), "items").rows


def _scan_ngrams(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``content`` hash and the distinct ``grams`` that pass the seed Bloom filter."""
    item_stats = items.selectExpr(
        "coalesce(sum(size(grams)), 0)",
        f"collect_set(least(size(words), {config.seed_words}))",
    )
    n_seeds, seed_lengths = item_stats.first()
    patterns = [
        pattern for length in seed_lengths or [1] for pattern in config.shapes(length)
    ]
    may_be_seed = BloomFilter.of(
        items.selectExpr("explode(grams) AS gram"), "gram", n_seeds
    ).may_hold

    def find_candidate_ngrams(texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts).hashes()
        ngrams_by_pattern = (pattern.of(words) for pattern in patterns)
        return [
            to_list_array(*ngrams.where(may_be_seed(ngrams.values)))
            for ngrams in ngrams_by_pattern
        ]

    gram_columns = [f"grams_{i}" for i in range(len(patterns))]
    hashed_docs = docs.selectExpr("doc_id", f"{_CONTENT_HASH} AS content", "text")
    scanned = map_texts(
        hashed_docs,
        find_candidate_ngrams,
        ", ".join(f"{name} array<bigint>" for name in gram_columns),
    )
    grams_expr = f"array_distinct(concat({', '.join(gram_columns)})) AS grams"
    return MaterializedResult(
        scanned.selectExpr("doc_id", "content", grams_expr), "scanned-texts"
    ).rows


def _compute_seed_weights(
    items: DataFrame, hits: DataFrame, config: LeakSearchConfig
) -> MaterializedResult:
    """Return the ``evidence`` weight of each (``gram``, ``item``) pair, with the item's ``needed`` threshold.

    Seeds that have no weight or occur in no text are omitted.
    """
    seeds = items.selectExpr(
        "item", "size(words) AS n_words", "posexplode(grams) AS (number, gram)"
    )
    item_grams = items.selectExpr(
        "explode(array_distinct(grams)) AS gram", "false AS in_text"
    )
    occurrences = item_grams.union(hits.selectExpr("gram", "true"))
    counts = aggregate(
        occurrences,
        ["gram"],
        {"n_texts": "count_if(in_text)", "n_items": "count_if(NOT in_text)"},
    )
    seed_counts = MaterializedResult(
        counts.where("n_items > 0"), "seed-counts"
    ).join_to(seeds, "gram", "item", "inner")
    seed_struct = f"struct(number, gram, n_texts, n_texts * n_items <= {config.rare_pairs:d} AS is_rare)"
    seeds_by_item = aggregate(
        seed_counts,
        ["item", "n_words"],
        {"seeds": f"sort_array(collect_list({seed_struct}))"},
    )

    @F.arrow_udf("evidence array<bigint>, needed bigint")
    def seed_weights_udf(
        lengths: pa.Array, frequencies: pa.Array, rare_flags: pa.Array
    ) -> pa.Array:
        rows = zip(
            lengths.to_pylist(), frequencies.to_numpy(False), rare_flags.to_numpy(False)
        )
        weights = (
            compute_seed_weights(
                n, config.shapes(n), *stats, math.ceil(config.min_similarity * n)
            )
            for n, *stats in rows
        )
        return pa.array(
            [
                {"evidence": evidence, "needed": threshold}
                for evidence, threshold in weights
            ]
        )

    weighted = seeds_by_item.withColumn(
        "weights", seed_weights_udf("n_words", "seeds.n_texts", "seeds.is_rare")
    )
    explode_expr = "inline(arrays_zip(seeds, weights.evidence)) AS (seed, evidence)"
    matched_seeds = weighted.selectExpr("item", "weights.needed", explode_expr).where(
        "evidence > 0 AND seed.n_texts > 0"
    )
    return MaterializedResult(
        matched_seeds.select("seed.gram", "item", "evidence", "needed"), "seeds"
    )


class CandidatePairs:
    """Candidate (text, item) pairs that share enough seed evidence to be aligned.

    Attributes:
        rows: The ``doc_id`` and ``content`` hash of every input row.
        seeded: One row per text, item and weighted seed that they share.
        pairs: The (``content``, ``item``) pairs whose total evidence reaches the item's threshold.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        config: LeakSearchConfig = LeakSearchConfig(),
    ) -> None:
        self._docs = docs
        self._items = _items(benchmark, config)
        self._search = config
        scanned = _scan_ngrams(docs, self._items, config)
        hits = MaterializedResult(
            scanned.selectExpr("content", "explode(grams) AS gram").distinct(),
            "seed-hits",
        ).rows
        self.rows = scanned.drop("grams")
        self.seeded = _compute_seed_weights(self._items, hits, config).join_to(
            hits, "gram", "content", "inner"
        )
        flagged_pairs = aggregate(
            self.seeded,
            ["content", "item"],
            {"is_enough": "sum(evidence) >= max(needed)"},
        )
        self.pairs = MaterializedResult(
            flagged_pairs.where("is_enough").drop("is_enough"), "candidates"
        )

    def leaks(self) -> DataFrame:
        """Align the candidates and return those that reach ``min_similarity``, with ``similarity``, ``start`` and ``end``."""
        pairs_with_words = salted_join(
            self.pairs.rows, self._items.drop("grams"), ["item"], "content", "inner"
        )
        # One text may contain the entire benchmark, so split long item lists across multiple rows.
        chunked = with_columns(
            pairs_with_words,
            {
                "part": f"row_number() OVER (PARTITION BY content ORDER BY item) DIV {_ITEMS_PER_ROW}"
            },
        )
        items_by_text = aggregate(
            chunked, ["content", "part"], {"items": "collect_list(struct(item, words))"}
        )
        _, candidate_docs = BloomFilter.of(
            self.pairs.rows, "content", self.pairs.count
        ).split(self._docs[["text"]], _CONTENT_HASH)
        texts = candidate_docs.selectExpr(
            f"{_CONTENT_HASH} AS content", f"{VALID_TEXT} AS text"
        ).dropDuplicates(["content"])
        config = self._search
        schema = to_arrow_schema(StructType.fromDDL(_LEAKS_SCHEMA))

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.RecordBatch.from_pylist(
                    list(_find_batch_leaks(batch, config)), schema
                )
                for batch in split_batches(batches)
            )

        return texts.join(items_by_text, "content").mapInArrow(
            align_batches, _LEAKS_SCHEMA
        )


def _find_batch_leaks(
    batch: pa.RecordBatch, config: LeakSearchConfig
) -> Iterator[dict]:
    words = _tokenize(batch["text"])
    hashes = words.hashes()
    for row_index, content_hash in enumerate(batch["content"].to_pylist()):
        doc_words = hashes.values[hashes.span(row_index)].view(np.int64)
        for item in batch["items"][row_index].as_py():
            if leak := config.best_alignment(np.array(item["words"]), doc_words):
                start, end = words.characters(row_index, leak.words)
                similarity = leak.score / (config.scoring.match * len(item["words"]))
                yield {
                    "content": content_hash,
                    "item": item["item"],
                    "similarity": similarity,
                    "start": start,
                    "end": end,
                }


def _with_item_ids(leaks: DataFrame, benchmark: DataFrame) -> DataFrame:
    item_ids = MaterializedResult(
        benchmark.selectExpr(f"{_CONTENT_HASH} AS item", "item_id").distinct(),
        "item-ids",
    )
    return item_ids.join_to(
        MaterializedResult(leaks, "leaks").rows, "item", "content", "inner"
    ).drop("item")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each input row and each ``benchmark`` item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``similarity``, and the ``start`` and exclusive ``end`` of the best-matching
    passage in code points. Ties go to the first passage. Duplicate items are counted once.
    """
    candidates = CandidatePairs(docs, benchmark, config)
    leaks = MaterializedResult(
        _with_item_ids(candidates.leaks(), benchmark), "named-leaks"
    )
    doc_leaks = leaks.join_to(candidates.rows, "content", "doc_id", "inner")
    return doc_leaks.select("doc_id", "item_id", "similarity", "start", "end")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated``, ``n_items`` and most similar leak, as in ``find_leaks``.

    Ties go to the largest ``item_id``. Clean documents have similarity 0 and nulls in the other leak columns.
    """
    candidates = CandidatePairs(docs, benchmark, config)
    agg_exprs = {
        "n_items": "int(count(*))",
        "best": "max(struct(similarity, item_id, start, end))",
    }
    best_leaks = MaterializedResult(
        aggregate(
            _with_item_ids(candidates.leaks(), benchmark), ["content"], agg_exprs
        ),
        "closest-leaks",
    )
    return best_leaks.join_to(candidates.rows, "content", "doc_id", width=2).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.similarity, 0) AS similarity",
        "best.start",
        "best.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Almost all clean rows bypass the shuffle."""
    contaminated = MaterializedResult(
        CandidatePairs(docs, benchmark, config).leaks().select("content").distinct(),
        "leaking-texts",
    )
    clean_docs, candidate_docs = BloomFilter.of(
        contaminated.rows, "content", contaminated.count
    ).split(docs, _CONTENT_HASH)
    hashed_docs = candidate_docs.selectExpr(
        f"{_CONTENT_HASH} AS content", "struct(*) AS document"
    )
    return clean_docs.union(
        contaminated.join_to(
            hashed_docs, "content", "document.doc_id", "left_anti"
        ).select("document.*")
    )
