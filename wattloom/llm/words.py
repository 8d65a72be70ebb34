"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattloom.llm.batches import (
    MAX_SLICE_ROWS,
    sizes_to_offsets,
    offsets_to_segment_ids,
    utf8_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLANK, _LETTER, _SYMBOL = range(3)

# UTF-8 lead bytes and byte widths of U+0080 to U+00BF and U+2000 to U+2FFF: typographic quotes, dashes and symbols.
_SYMBOL_WIDTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}

# Half-open code point ranges of scripts written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana and
# Han ideographs; their compatibility forms; halfwidth katakana; and the supplementary ideographs.
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x323B0,
)

# Half-open code point ranges of those scripts' punctuation: ideographic marks and fullwidth forms of ASCII symbols.
_UNSPACED_SYMBOL_RANGES = (
    0x3000,
    0x3040,
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)

_TEXT_INDEX_BITS = (MAX_SLICE_ROWS - 1).bit_length()


def _build_byte_classes(symbol_class: int) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return bytes(
        (
            _BLANK
            if c.isspace()
            else _LETTER if c.isalnum() or not c.isascii() else symbol_class
        )
        for c in characters
    )


# Tokenization modes. A word is a run of bytes of the same class. Symbols are treated as letters, dropped, or
# emitted as separate words.
SPLIT_ON_WHITESPACE = _build_byte_classes(_LETTER)
SPLIT_DROP_SYMBOLS = _build_byte_classes(_BLANK)
SPLIT_KEEP_SYMBOLS = _build_byte_classes(_SYMBOL)


class Hashes(NamedTuple):
    """A ragged array of hashes, where text ``i`` corresponds to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    def span(self, text_index: int) -> slice:
        """Return the slice of ``values`` that holds one text's hashes."""
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter the hashes by a boolean mask."""
        positions = np.flatnonzero(mask)
        return Hashes(self.values[positions], np.searchsorted(positions, self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def _find_multibyte_chars(
    data: np.ndarray, ranges: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of three- and four-byte characters whose code points are in ``ranges``."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third, fourth = data.take(
        starts + np.arange(4)[:, None], mode="clip"
    ).astype(np.int64)
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    code_points = np.where(first >= 0xF0, code_points << 6 | fourth & 0x3F, code_points)
    in_range = np.searchsorted(ranges, code_points, "right") % 2 == 1
    return starts[in_range], (starts + 3 + (first >= 0xF0))[in_range]


class TokenizedTexts:
    """An array of texts split into words. ``starts`` and ``ends`` are byte offsets into the concatenated texts.

    With ``splits_unspaced``, each character of a script written without spaces is a separate word.
    """

    def __init__(
        self, texts: pa.Array, class_table: bytes, *, splits_unspaced: bool = False
    ) -> None:
        self._data, self._offsets = utf8_bytes(texts)
        classes = np.frombuffer(bytearray(self._data).translate(class_table), np.uint8)
        for lead_byte, width in _SYMBOL_WIDTH_BY_LEAD_BYTE.items():
            classes[
                np.flatnonzero(self._data == lead_byte)[:, None] + np.arange(width)
            ] = class_table[ord("-")]
        is_boundary = np.zeros(len(classes) + 1, bool)
        if splits_unspaced:
            classes[
                _find_multibyte_chars(self._data, _UNSPACED_SYMBOL_RANGES)[0][:, None]
                + np.arange(3)
            ] = class_table[ord("-")]
            is_boundary[
                np.concatenate(
                    _find_multibyte_chars(self._data, _UNSPACED_SCRIPT_RANGES)
                )
            ] = True
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        is_boundary[self._offsets] = True
        in_word = classes != _BLANK
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self._bounds = np.searchsorted(self.starts, self._offsets)

    def _pieces(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash chunks of up to eight bytes, mixing in each chunk's distance from the end of its word."""
        remaining = remaining.view(np.uint64)
        chunks = sliding_uint64(self._data, "<")[starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return mix64(chunks + remaining * GOLDEN_GAMMA)

    def hashes(self) -> Hashes:
        """Hash every word."""
        lengths = self.ends - self.starts
        values = self._pieces(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        bounds = sizes_to_offsets((lengths[long_words] - 1) // 8)
        segment_ids = offsets_to_segment_ids(bounds)
        chunk_offsets = 8 * (np.arange(len(segment_ids)) - bounds[segment_ids] + 1)
        word_ids = long_words[segment_ids]
        np.add.at(
            values,
            word_ids,
            self._pieces(
                self.starts[word_ids] + chunk_offsets, lengths[word_ids] - chunk_offsets
            ),
        )
        return Hashes(values, self._bounds)

    def stems(self, length: int) -> Hashes:
        """Hash the first ``length`` bytes (at most eight) of every word longer than ``length``."""
        stems = ~self._pieces(self.starts, np.array([length]))
        return Hashes(stems, self._bounds).where(self.ends - self.starts > length)

    def characters(self, text_index: int, word_range: range) -> tuple[int, int]:
        """Return the start and end offsets, in code points, of a range of words within one text."""
        first_word = self._bounds[text_index]
        is_char_start = (
            self._data[
                self._offsets[text_index] : self.ends[first_word + word_range[-1]]
            ]
            & 0xC0
            != 0x80
        )
        start_byte = self.starts[first_word + word_range[0]] - self._offsets[text_index]
        return int(is_char_start[:start_byte].sum()), int(is_char_start.sum())


def hash_ngrams(words: Hashes, length: int, gap: int | None = None) -> Hashes:
    """Hash each text's n-grams of ``length`` words, in order, skipping the inner word at index ``gap`` if given."""
    values = words.values.copy()
    for offset in range(1, length):
        values *= GOLDEN_GAMMA
        if offset != gap:
            values[:-offset] += words.values[offset:]
    is_complete = np.arange(length, len(values) + length) <= np.repeat(
        words.bounds[1:], words.sizes
    )
    return Hashes(mix64(values), words.bounds).where(is_complete)


def pad_with_end_markers(words: Hashes, pad_counts: np.ndarray) -> Hashes:
    """Append ``pad_counts[i]`` end markers to text ``i``. The marker is a sentinel distinct from word hashes."""
    return Hashes(
        np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), GOLDEN_GAMMA),
        words.bounds + sizes_to_offsets(pad_counts),
    )


def count_distinct_hashes(*sequences: Hashes) -> tuple[Hashes, np.ndarray]:
    """Return the sorted distinct hashes of each text in one slice, and their counts across all ``sequences``.

    The high bits of each hash are replaced by the text index, so a single sort handles all texts.
    """
    shift = 64 - _TEXT_INDEX_BITS
    hash_mask = np.uint64((1 << shift) - 1)
    text_prefixes = np.arange(len(sequences[0].sizes), dtype=np.uint64) << shift
    prefixed = [
        np.repeat(text_prefixes, sequence.sizes) | sequence.values & hash_mask
        for sequence in sequences
    ]
    distinct, counts = np.unique(np.concatenate(prefixed), return_counts=True)
    return (
        Hashes(
            distinct & hash_mask,
            np.append(np.searchsorted(distinct, text_prefixes), len(distinct)),
        ),
        counts,
    )
