"""Extraction and weighting of seeds: word n-grams used to find candidate matches between documents and test items.

An item's seeds are its n-grams of ``seed_words`` words, plus gapped seeds: two n-grams one word shorter, separated by a
wildcard word, which still match when every third word is replaced. An item shorter than an n-gram is a single seed.

One rare seed is enough to trigger alignment of a document with an item. A common seed, such as "one of the", would pair
most documents with many items, so common seeds are weighted only by the words they cover. As in prefix filtering, the
most frequent are pruned and their words assumed to match, and the other seeds must cover the remaining words required
for a leak. A copy is therefore aligned if it has a rare seed or its seeds cover enough words, however often it occurs.
"""

from typing import NamedTuple

import numpy as np

from wattloom.llm.words import Hashes, hash_ngrams


class SeedPattern(NamedTuple):
    """An n-gram of ``length`` words, with an optional wildcard at position ``gap``."""

    length: int
    gap: int | None = None

    def of(self, word_hashes: Hashes) -> Hashes:
        """Hash the seed starting at each word of each text."""
        return hash_ngrams(word_hashes, self.length, self.gap)


def select_seed_patterns(n_words: int, seed_words: int) -> list[SeedPattern]:
    """Return the seed patterns for an item with at least one word."""
    if n_words < seed_words or seed_words == 1:
        return [SeedPattern(min(n_words, seed_words))]
    return [SeedPattern(seed_words), SeedPattern(2 * seed_words - 1, seed_words - 1)]


def extract_seeds(
    word_hashes: np.ndarray, patterns: list[SeedPattern]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start positions of all seeds in one text."""
    hashes = [
        pattern.of(
            Hashes(word_hashes.view(np.uint64), np.array([0, len(word_hashes)]))
        ).values
        for pattern in patterns
    ]
    return np.concatenate(hashes).view(np.int64), np.concatenate(
        [np.arange(len(pattern_hashes)) for pattern_hashes in hashes]
    )


def _seed_coverage(
    n_words: int, patterns: list[SeedPattern]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of seed indices, in ``extract_seeds`` order, and the word positions they cover."""
    spans = enumerate(
        (start, *pattern)
        for pattern in patterns
        for start in range(n_words - pattern.length + 1)
    )
    pairs = [
        (seed_idx, start + i)
        for seed_idx, (start, length, gap) in spans
        for i in range(length)
        if i != gap
    ]
    return tuple(np.array(pairs).T)


def compute_seed_weights(
    n_words: int,
    patterns: list[SeedPattern],
    frequencies: np.ndarray,
    is_rare: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, int]:
    """Return the weight of each of an item's seeds (0 if pruned) and the total weight required for a candidate.

    All common seeds are pruned if together they cover fewer than ``min_words``. Otherwise the most frequent are pruned
    as long as two seeds' worth of words is still required, so that a single common phrase never produces a candidate.
    """
    seed_idx, word_idx = _seed_coverage(n_words, patterns)
    is_pruned = ~is_rare
    if len(np.unique(word_idx[is_pruned[seed_idx]])) >= min_words:
        ranks = np.argsort(np.lexsort((-frequencies, is_rare)))
        min_ranks = np.full(n_words, len(ranks))
        np.minimum.at(min_ranks, word_idx, ranks[seed_idx])
        is_pruned = (
            ranks < np.sort(min_ranks)[max(min_words - 2 * patterns[0].length, 0)]
        )
    is_assumed_match = np.isin(np.arange(n_words), word_idx[is_pruned[seed_idx]])
    threshold = min_words - int(is_assumed_match.sum())
    return (
        np.where(
            is_rare,
            threshold,
            np.bincount(seed_idx, ~is_assumed_match[word_idx]).astype(np.int64),
        ),
        threshold,
    )
