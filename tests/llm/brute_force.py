"""Brute-force reference implementations that define the expected behaviour of the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations


def shingle_weights(text: str | None, length: int = 5) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    all_keys = x.keys() | y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in all_keys)
        for i in x.keys() & y.keys()
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def near_duplicate_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, frozenset]:
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    similarities = {
        (a, b): probability_jaccard(weights[a], weights[b])
        for a, b in combinations(texts, 2)
    }
    return find_connected_components(
        texts,
        (
            pair
            for pair, similarity in similarities.items()
            if similarity > threshold - 1e-9
        ),
    )


def smith_waterman(
    item: Sequence, passage: Sequence, match: int = 2, mismatch: int = 1, gap: int = 1
) -> int:
    scores = defaultdict(int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (
                match if item_token == passage_token else -mismatch
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] - gap, scores[i, j - 1] - gap
            )
    return max(scores.values(), default=0)


def ppm_scores(
    training_texts: Iterable[str | None],
    texts: Iterable[str | None],
    order: int,
    *,
    adapts: bool = False
) -> list[float]:
    def iter_steps(text: str | None) -> Iterable[tuple[list[bytes], int]]:
        data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
        return (
            ([data[i - depth : i] for depth in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        )

    def update_counts(contexts: list[bytes], symbol: int) -> None:
        for context in contexts:
            trie[context][symbol] += 1

    trie = defaultdict(Counter)
    for step in (step for text in training_texts for step in iter_steps(text)):
        update_counts(*step)

    def compute_probability(contexts: list[bytes], symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for context in contexts:
            counts = {
                candidate: count
                for candidate, count in trie[context].items()
                if candidate not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / total
            escape_probability *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_probability / (256 - len(excluded))

    def score_symbol(contexts: list[bytes], symbol: int) -> float:
        score = math.log10(compute_probability(contexts, symbol))
        if adapts:
            update_counts(contexts, symbol)
        return score

    return [sum(score_symbol(*step) for step in iter_steps(text)) for text in texts]


def _is_valid_card_number(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_digits = "".join(
        str(digit * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if PATTERNS[kind][1](match[0])
    ]
