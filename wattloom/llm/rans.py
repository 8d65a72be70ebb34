"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

A sequence of ids is encoded as a *frame* of independent blocks. Within a block, id ``i`` goes to lane ``i % lanes``.
Each lane has a 64-bit state, and all lanes emit 32-bit words into the block's shared stream. A block's *checkpoint*
holds everything a decoder needs to start there, so any subset of blocks can be decoded independently and in parallel.

Frame layout (little-endian):

    header       "rANS", lanes u32, ids per block u32, CRC-32 of the frequency table u32, number of ids u64
    checkpoints  per block: offset of its first word u32, CRC-32 of its ids as u32 values u32, a u64 state per lane
    checksum     CRC-32 of the header and the checkpoints u32
    words        the streams of all blocks, u32 each
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sIIIQ"
_CHECKSUM_FORMAT = "<I"

# Between steps every state lies in [2 ** 31, 2 ** 63).
_WORD_BITS = 32
_STATE_BITS = 63
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)

# The table has at least 2 ** 16 slots, and at least 2 ** 5 times as many slots as observed ids.
_MIN_PRECISION = 16
_SPARE_BITS = 5


class CorruptFrameError(ValueError):
    """A frame is lost or repeated, fails a checksum, or was coded with another frequency table."""


class BlockLayout(NamedTuple):
    """Block dimensions: each of the ``lanes`` encodes ``steps`` ids."""

    lanes: int = 32
    steps: int = 1024


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    n_observed = int(np.count_nonzero(counts))
    total = int(counts.sum())
    n_slots = 1 << max(_MIN_PRECISION, n_observed.bit_length() + _SPARE_BITS)
    scaled_cumsum = (
        np.cumsum(counts).astype(object) * (n_slots - n_observed) // max(total, 1)
    )
    return np.diff(scaled_cumsum.astype(np.int64), prepend=0) + (counts > 0)


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


def _find_corrupt_blocks(
    ids: np.ndarray, checkpoints: np.ndarray, block_size: int
) -> list[int]:
    expected = enumerate(checkpoints["checksum"])
    return [
        i
        for i, checksum in expected
        if _checksum(ids[i * block_size : (i + 1) * block_size]) != checksum
    ]


class RansCodec:
    """Encodes and decodes frames using a table of ``frequencies`` indexed by id, from ``normalize_frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._slots = int(frequencies.sum())
        self._table_checksum = _checksum(frequencies)
        self._precision = self._slots.bit_length() - 1
        # An extra sentinel id pads the last block. It spans all slots, so encoding it leaves the state unchanged.
        self._padding = len(frequencies)
        self._frequencies = np.append(frequencies, self._slots).astype(np.uint64)
        self._first_slots = np.append(np.cumsum(frequencies) - frequencies, 0).astype(
            np.uint64
        )
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray, layout: BlockLayout = BlockLayout()) -> bytes:
        """Encode any number of ids as one frame. Every id must have a nonzero frequency."""
        if len(ids) and (
            ids.max() >= self._padding
            or not self._frequencies[np.flatnonzero(np.bincount(ids))].all()
        ):
            raise ValueError("an id has no frequency in the table")
        steps = max(min(layout.steps, -(-len(ids) // layout.lanes)), 1)
        block_size = steps * layout.lanes
        padded = np.pad(
            ids.astype(np.uint32),
            (0, -len(ids) % block_size),
            constant_values=self._padding,
        )
        states, lengths, words = self._push(padded.reshape(-1, steps, layout.lanes))

        checkpoints = np.zeros(len(states), _checkpoint_dtype(layout.lanes))
        checkpoints["first_word"], checkpoints["states"] = (
            np.cumsum(lengths) - lengths,
            states,
        )
        checkpoints["checksum"] = [
            _checksum(ids[start : start + block_size])
            for start in range(0, len(ids), block_size)
        ]
        index = (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                layout.lanes,
                block_size,
                self._table_checksum,
                len(ids),
            )
            + checkpoints.tobytes()
        )
        return (
            index + struct.pack(_CHECKSUM_FORMAT, zlib.crc32(index)) + words.tobytes()
        )

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)`` of a frame, decoding only the blocks that contain them."""
        block_size, n_ids, checkpoints, words = self._open(frame)
        stop = n_ids if stop is None else min(stop, n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first_block = start // block_size
        selected_checkpoints = checkpoints[first_block : -(-stop // block_size)]
        ids = self._pop(selected_checkpoints, words, block_size)[
            : n_ids - first_block * block_size
        ]
        if corrupt_blocks := _find_corrupt_blocks(
            ids, selected_checkpoints, block_size
        ):
            raise CorruptFrameError(
                f"block {first_block + corrupt_blocks[0]} of a frame fails its checksum"
            )
        return ids[start - first_block * block_size : stop - first_block * block_size]

    def damaged_spans(self, frame: bytes) -> list[tuple[int, int]]:
        """The start and stop of every block that fails its checksum. All other ids of the frame can be decoded."""
        block_size, n_ids, checkpoints, words = self._open(frame)
        corrupt_blocks = _find_corrupt_blocks(
            self._pop(checkpoints, words, block_size)[:n_ids], checkpoints, block_size
        )
        return [
            (i * block_size, min((i + 1) * block_size, n_ids)) for i in corrupt_blocks
        ]

    def _open(self, frame: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Validate a frame's header and checkpoints, and return its block size, id count, checkpoints and words."""
        try:
            magic, lanes, block_size, table_checksum, n_ids = struct.unpack_from(
                _HEADER_FORMAT, frame
            )
            checkpoints = np.frombuffer(
                frame,
                _checkpoint_dtype(lanes),
                -(-n_ids // block_size),
                struct.calcsize(_HEADER_FORMAT),
            )
            index_end = struct.calcsize(_HEADER_FORMAT) + checkpoints.nbytes
            (index_checksum,) = struct.unpack_from(_CHECKSUM_FORMAT, frame, index_end)
            words = np.frombuffer(
                frame, "<u4", offset=index_end + struct.calcsize(_CHECKSUM_FORMAT)
            )
        except (struct.error, ValueError, ArithmeticError) as error:
            raise CorruptFrameError(
                "a frame is cut off or has a damaged header"
            ) from error
        if magic != _MAGIC or index_checksum != zlib.crc32(frame[:index_end]):
            raise CorruptFrameError(
                "a frame's header or checkpoints fail their checksum"
            )
        if table_checksum != self._table_checksum:
            raise CorruptFrameError("a frame was coded with another frequency table")
        return block_size, n_ids, checkpoints, words

    def _push(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode ``[block][step][lane]`` ids in reverse. Return the final states, word count per block, and words."""
        states = np.full((len(blocks), blocks.shape[2]), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(blocks.shape, "<u4")
        is_emitted = np.empty(blocks.shape, bool)
        for step in reversed(range(blocks.shape[1])):
            ids = blocks[:, step].astype(np.intp)
            frequencies = self._frequencies.take(ids)
            is_emitted[:, step] = needs_renorm = states >= frequencies << (
                _STATE_BITS - self._precision
            )
            words[:, step] = states
            quotients, remainders = np.divmod(
                np.where(needs_renorm, states >> _WORD_BITS, states), frequencies
            )
            states = (
                (quotients << self._precision)
                + remainders
                + self._first_slots.take(ids)
            )
        return states, is_emitted.sum(axis=(1, 2)), words[is_emitted]

    def _pop(
        self, checkpoints: np.ndarray, words: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode whole blocks from their checkpoints. Values past the end of a partial last block are undefined."""
        states = checkpoints["states"].astype(np.uint64)
        cursors = checkpoints["first_word"].astype(np.int64) - 1
        words = np.append(words, np.uint32(0))
        blocks = np.empty(
            (len(states), block_size // states.shape[1], states.shape[1]), np.uint32
        )
        for step in range(blocks.shape[1]):
            slots = states & (self._slots - 1)
            blocks[:, step] = ids = self._id_of_slot.take(slots.view(np.int64)).astype(
                np.intp
            )
            states = (
                self._frequencies.take(ids) * (states >> self._precision)
                + slots
                - self._first_slots.take(ids)
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            positions = cursors[:, None] + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << _WORD_BITS | words.take(positions, mode="clip"),
                states,
            )
            cursors = positions[:, -1]
        return blocks.ravel()
