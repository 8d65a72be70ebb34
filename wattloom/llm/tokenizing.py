"""Batch tokenization with the ``tokenizers`` library.

Most words in a corpus are repeats. A byte-level BPE tokenizer never merges across a word boundary, so texts are split
into pieces at those boundaries, and the library is called only for pieces missing from a bounded cache. The ids are
identical to those from encoding the whole text. All other kinds of tokenizer receive whole texts.
"""

import json
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattloom.llm.batches import sizes_to_offsets, iter_text_slices, utf8_bytes

# A piece starts at whitespace that follows a visible character, or at punctuation that follows an ASCII letter.
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,"

# UTF-8 lead bytes of the two-byte and three-byte whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = range(0xE1, 0xE4)

_PIECES_PER_LINE = 256
_MAX_CACHED_PIECE_LENGTH = 64


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, so encoding piece by piece gives the same ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (model.get("type"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or config.get("normalizer"):
        return False
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    crosses_boundary = (
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or set(token["content"].encode()) & {*_WHITESPACE_BYTES, *_PUNCTUATION_BYTES}
        for token in config.get("added_tokens", [])
    )
    is_plain = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
    )
    return (
        is_plain
        and not any(crosses_boundary)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece in the concatenated texts, followed by the end offset of the last."""
    is_boundary = np.zeros(len(data) + 1, bool)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    may_follow_space = (prev1 <= ord(" ")) | (prev2 == _TWO_BYTE_SPACE_LEAD)
    may_follow_space |= (prev3 >= _THREE_BYTE_SPACE_LEADS.start) & (
        prev3 < _THREE_BYTE_SPACE_LEADS.stop
    )
    follows_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    for delimiters, can_split in (
        (_WHITESPACE_BYTES, ~may_follow_space),
        (_PUNCTUATION_BYTES, follows_letter),
    ):
        for delimiter in delimiters:
            is_boundary[:-1] |= (data == delimiter) & can_split
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


class TextEncoder:
    """A tokenizer that is loaded from a file on the driver and serialized to the executors with this object.

    No special tokens are added and nothing is truncated or padded. A special token that appears literally in a text
    is encoded as its own id, unless ``specials_as_text`` is set. Each process caches the ids of about
    ``cached_pieces`` short pieces.
    """

    def __init__(
        self,
        tokenizer_path: str,
        *,
        specials_as_text: bool = False,
        cached_pieces: int = 650_000,
    ) -> None:
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._specials_as_text = specials_as_text
        self._cached_pieces = cached_pieces
        self._by_pieces = _is_plain_byte_level_bpe(json.loads(config_json))
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the offsets of each text within it."""
        if not self._by_pieces:
            ids = [
                text_ids
                for chunk in iter_text_slices(texts)
                for text_ids in self._ask_library(texts[chunk].to_pylist())
            ]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = utf8_bytes(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        packed_ids, byte_offsets = utf8_bytes(
            self._look_up(dict_encoded.dictionary.to_numpy(False).tolist()).take(
                dict_encoded.indices
            )
        )
        ids = packed_ids.view(np.uint32)
        return (
            ids,
            byte_offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize,
        )

    def _ask_library(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode one text per call, since the library would parallelize a larger batch across other tasks' cores."""
        # Set on every call because the library does not pickle this setting.
        self._tokenizer.encode_special_tokens = self._specials_as_text
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _look_up(self, pieces: list[bytes]) -> pa.Array:
        """Return the packed ids of distinct pieces, encoding any cache misses.

        A full cache evicts its newest half, since frequent words tend to be seen early.
        """
        cached_ids = list(map(self._cache.get, pieces))
        new_entries = self._encode_pieces(
            [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        )
        if len(self._cache) + len(new_entries) > self._cached_pieces:
            for _ in range(len(self._cache) // 2):
                self._cache.popitem()
        self._cache.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
        )
        return pa.array(
            [ids or new_entries[piece] for piece, ids in zip(pieces, cached_ids)],
            pa.large_binary(),
        )

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Map each piece to its packed ids.

        Space-prefixed words never merge with each other, so they are concatenated to avoid most library calls.
        """
        words, others = [], []
        for piece in pieces:
            (
                words if piece[:1] == b" " and piece[1:].decode().isalpha() else others
            ).append(piece)
        lines = [
            b"".join(words[i : i + _PIECES_PER_LINE])
            for i in range(0, len(words), _PIECES_PER_LINE)
        ]
        ids = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *self._ask_library([text.decode() for text in lines + others]),
            ]
        )
        ordered_pieces = words + others
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, ordered_pieces))),
        )
        packed_ids = ids.tobytes()
        return {
            piece: packed_ids[i:j]
            for piece, (i, j) in zip(
                ordered_pieces, pairwise((offsets * ids.itemsize).tolist())
            )
        }
