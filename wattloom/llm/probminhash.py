"""ProbMinHash signatures (Ertl, 2020) of weighted word shingles, and the probability Jaccard they estimate."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_slices,
)
from wattloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    GOLDEN_GAMMA,
    Hashes,
    TokenizedTexts,
    mix64,
    hash_ngrams,
    pad_with_end_markers,
    count_distinct_hashes,
)

NUM_REGISTERS = 128

ROUNDING_TOLERANCE = 1e-9


def weighted_shingles(texts: pa.Array, shingle_words: int) -> tuple[Hashes, np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` lowercase words, weighted by ``1 + log(count)``.

    A text with fewer words, or none, produces a single shingle.
    """
    words = TokenizedTexts(pc.utf8_lower(texts), SPLIT_ON_WHITESPACE).hashes()
    shingles, counts = count_distinct_hashes(
        hash_ngrams(
            pad_with_end_markers(words, np.maximum(shingle_words - words.sizes, 0)),
            shingle_words,
        )
    )
    return shingles, 1 + np.log(counts)


def compute_signatures(shingles: Hashes, weights: np.ndarray) -> np.ndarray:
    """Return one row of hashes per text. The per-register collision probability of two texts is their similarity.

    Each shingle drives a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to
    a random register, which keeps the earliest shingle. A shingle stops once its arrival time passes those of all its
    text's registers, so most shingles of a long text are sampled only once. The rest double their draws each round.
    """
    min_arrivals = np.full(len(shingles.sizes) * NUM_REGISTERS, np.inf)
    selected_shingles = np.zeros(len(min_arrivals), np.uint64)
    active_shingles, text_ids, last_arrivals = (
        shingles.values,
        offsets_to_segment_ids(shingles.bounds),
        np.zeros(len(weights)),
    )
    num_draws = 0
    while len(active_shingles):
        draw_indices = np.arange(num_draws, max(2 * num_draws, 1), dtype=np.uint64)
        random_bits = mix64(active_shingles + GOLDEN_GAMMA * draw_indices[:, None])
        uniform = ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
        arrivals = last_arrivals - np.log(uniform).cumsum(axis=0) / weights
        registers = (
            text_ids * NUM_REGISTERS + (random_bits & NUM_REGISTERS - 1).view(np.int64)
        ).ravel()
        np.minimum.at(min_arrivals, registers, arrivals.ravel())
        min_indices = np.flatnonzero(min_arrivals[registers] == arrivals.ravel())
        selected_shingles[registers[min_indices]] = active_shingles[
            min_indices % len(active_shingles)
        ]

        active_indices = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, NUM_REGISTERS).max(axis=1)[text_ids]
        )
        active_shingles, text_ids, weights, last_arrivals = (
            values[active_indices]
            for values in (active_shingles, text_ids, weights, arrivals[-1])
        )
        num_draws += len(draw_indices)
    return mix64(
        ~selected_shingles.reshape(-1, NUM_REGISTERS)
        + GOLDEN_GAMMA * np.arange(NUM_REGISTERS, dtype=np.uint64)
    )


def probability_jaccard(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Return the exact probability Jaccard similarity of two weighted sets.

    This is the sum over shared i of 1 / sum over j of max(xj / xi, yj / yi). With equal weights it reduces to the
    Jaccard index.
    """
    _, left_indices, right_indices = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    return similarity_of_shared(
        left_weights[left_indices],
        right_weights[right_indices],
        left_weights.sum(),
        right_weights.sum(),
    )


def similarity_of_shared(
    x: np.ndarray, y: np.ndarray, x_total: float, y_total: float
) -> float:
    """Compute the probability Jaccard similarity from two sets' shared-element weights and total weights.

    Sorting by x / y reduces each inner sum to two cumulative sums.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    y_dominant_sums = y_total - y.sum() + y.cumsum()
    x_dominant_sums = x_total - x.cumsum()
    return float(np.sum(1 / (y_dominant_sums / y + x_dominant_sums / x)))


def find_spanning_edges(
    texts: pa.Array,
    probes: np.ndarray,
    cluster_ids: np.ndarray,
    shingle_words: int,
    threshold: float,
) -> np.ndarray:
    """Return a minimal set of index pairs connecting each probe's cluster to all texts that reach the threshold.

    If the shared shingles make up fractions a and b of two texts' weights, their similarity is at most
    1 / (1 / a + 1 / b - 1). One pass computes this upper bound for all texts, leaving few candidates to verify exactly.
    """
    chunks = [
        weighted_shingles(texts[text_slice], shingle_words)
        for text_slice in iter_text_slices(texts)
    ]
    shingle_ids, unique_shingles = pd.factorize(
        np.concatenate([hashes.values for hashes, _ in chunks])
    )
    shingles = Hashes(
        shingle_ids,
        sizes_to_offsets(np.concatenate([hashes.sizes for hashes, _ in chunks])),
    )
    starts = shingles.bounds[:-1]
    weights = np.concatenate([chunk_weights for _, chunk_weights in chunks])
    norm_weights = weights / np.repeat(np.add.reduceat(weights, starts), shingles.sizes)

    edges = []
    cluster_ids = cluster_ids.copy()
    probe_weights = np.zeros(len(unique_shingles))
    min_similarity = threshold - ROUNDING_TOLERANCE
    for probe in probes:
        probe_span = shingles.span(probe)
        probe_weights[shingle_ids[probe_span]] = norm_weights[probe_span]
        matched_weights = probe_weights.take(shingle_ids)
        probe_weights[shingle_ids[probe_span]] = 0
        a = np.add.reduceat(matched_weights, starts)
        b = np.add.reduceat(norm_weights * (matched_weights > 0), starts)
        for candidate in np.flatnonzero(
            (a * b > min_similarity * (a + b - a * b))
            & (cluster_ids != cluster_ids[probe])
        ):
            candidate_span = shingles.span(candidate)
            if cluster_ids[candidate] == cluster_ids[probe]:
                continue
            if (
                probability_jaccard(
                    shingle_ids[probe_span],
                    norm_weights[probe_span],
                    shingle_ids[candidate_span],
                    norm_weights[candidate_span],
                )
                >= min_similarity
            ):
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[probe]
                edges.append((probe, candidate))
    return np.array(edges, np.int64).reshape(-1, 2)
