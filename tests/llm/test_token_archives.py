"""Test that token archives round-trip the exact token IDs produced by tokenizing each full text."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_words
from tests.support import collect_sorted_rows, session_settings
from wattloom.llm import queries
from wattloom.llm.rans import (
    RansCodec,
    CorruptFrameError,
    BlockLayout,
    normalize_frequencies,
)
from wattloom.llm.token_archives import TokenArchive
from wattloom.llm.tokenizing import TextEncoder

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t\r.,'aZ7é世😀\0\x1c\x85\xa0  　",
    "'s",
    " the",
    "...",
    "<|endoftext|>",
    " слово",
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


class TestCodec:
    IDS = np.random.default_rng(0).zipf(1.3, 100_000) % 5000
    CODEC = RansCodec(normalize_frequencies(np.bincount(IDS)))

    @settings(deadline=None)
    @given(
        st.lists(st.integers(0, 9), max_size=300),
        st.integers(1, 5),
        st.integers(1, 40),
        st.data(),
    )
    def test_round_trips_full_sequence_and_any_slice(self, ids, lanes, steps, data):
        codec = RansCodec(normalize_frequencies(np.bincount([*ids, 0])))
        frame = codec.encode(np.array(ids, np.uint32), BlockLayout(lanes, steps))
        start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
        assert (
            codec.decode(frame).tolist(),
            codec.decode(frame, start, stop).tolist(),
        ) == (ids, ids[start:stop])

    def test_reference_decoder_reads_block_using_documented_layout(self):
        frequencies = normalize_frequencies(np.bincount(self.IDS)).tolist()
        cumulative_freqs = [0, *accumulate(frequencies)]
        frame = self.CODEC.encode(self.IDS[:200], BlockLayout(2, 50))
        second_checkpoint = frame[48:72]
        words = np.frombuffer(frame[76:], "<u4").tolist()
        cursor, checksum = np.frombuffer(second_checkpoint[:8], "<u4").tolist()
        states = np.frombuffer(second_checkpoint[8:], "<u8").tolist()
        ids = []
        for lane in [0, 1] * 50:
            quotient, slot = divmod(states[lane], cumulative_freqs[-1])
            ids.append(
                next(
                    i for i in range(len(frequencies)) if slot < cumulative_freqs[i + 1]
                )
            )
            states[lane] = (
                frequencies[ids[-1]] * quotient + slot - cumulative_freqs[ids[-1]]
            )
            if states[lane] < 2**31:
                states[lane], cursor = states[lane] << 32 | words[cursor], cursor + 1
        assert ids == self.IDS[100:200].tolist() and checksum == zlib.crc32(
            np.array(ids, "<u4")
        )
        assert (states, cursor) == ([2**31] * 2, len(words))

    def test_encoded_size_is_close_to_entropy(self):
        entropy = -np.log2(np.bincount(self.IDS)[self.IDS] / len(self.IDS)).sum() / 8
        assert entropy < len(self.CODEC.encode(self.IDS)) < 1.02 * entropy

    def test_encodes_extremely_rare_id_and_rejects_unseen_id(self):
        codec = RansCodec(normalize_frequencies(np.array([10**17, 0, 1])))
        assert (
            codec.decode(codec.encode(np.array([2, 0, 2] * 50))).tolist()
            == [2, 0, 2] * 50
        )
        with pytest.raises(ValueError, match="no frequency"):
            codec.encode(np.array([1]))

    # These frames are corrupted on purpose.
    def test_corruption_is_detected_and_isolated_to_one_block(self):
        frame = bytearray(self.CODEC.encode(self.IDS))
        frame[len(frame) // 2] ^= 0x40
        with pytest.raises(CorruptFrameError, match="block 1"):
            self.CODEC.decode(frame)
        assert (self.CODEC.decode(frame, 70_000) == self.IDS[70_000:]).all()

    def test_rejects_corrupt_index_truncated_frame_and_mismatched_frequency_table(self):
        frame = self.CODEC.encode(self.IDS[:200], BlockLayout(2, 50))
        bit_flipped_frames = [
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
            for offset in range(76)
        ]
        for corrupt_frame in [*bit_flipped_frames, frame[:10], frame[:60], frame[:-40]]:
            with pytest.raises(CorruptFrameError):
                self.CODEC.decode(corrupt_frame)
        with pytest.raises(CorruptFrameError, match="another frequency table"):
            RansCodec(normalize_frequencies(np.ones(5000, np.int64))).decode(frame)


@pytest.mark.parametrize(
    "name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_cached_encoding_matches_full_text_tokenization(name, as_text):
    encoder = TextEncoder(
        tokenizer_path(name), specials_as_text=as_text, cached_pieces=50
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = as_text

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_query_matches_sequential_tokenization(spark, small_folder, ids_of):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    tokenized_docs = [ids_of(text) for _, text in docs]
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(
            docs, accumulate(map(len, tokenized_docs), initial=0), tokenized_docs
        )
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(queries.archived_tokens(spark, small_folder))
            == expected
        )


def test_files_preserve_stream_order_and_support_range_reads(
    spark, tmp_path, encoder, ids_of
):
    texts = {
        doc_id: " ".join(random_words(doc_id, doc_id)) for doc_id in reversed(range(90))
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenArchive.write(
            documents(spark, list(texts.items())),
            f"{tmp_path}/a",
            encoder,
            EOS_TOKEN_ID,
            BlockLayout(4, 16),
            900,
        )
    archive = TokenArchive(spark, f"{tmp_path}/a")
    stream = [i for doc_id in sorted(texts) for i in ids_of(texts[doc_id])]
    files = sorted(tmp_path.glob("a/frames/*/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for frame_doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in frame_doc_ids
    ]
    assert len(files) > 1 and stored_doc_ids == sorted(texts)
    for start, stop in [(0, 1), (777, 5000), (9000, 10**9), (50, 50)]:
        assert [
            i for _, ids in collect_sorted_rows(archive.span(start, stop)) for i in ids
        ] == stream[start:stop]


def test_edge_cases(spark, tmp_path, encoder, ids_of):
    long_text = " ".join(random_words(1, 200_000))
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (3, "other"),
        (4, long_text),
        (5, "世界\0"),
    ]
    restored = collect_sorted_rows(
        TokenArchive.write(
            documents(spark, rows), f"{tmp_path}/a", encoder, EOS_TOKEN_ID
        ).documents()
    )
    assert [start for _, start, _, _ in restored] == [
        0,
        *accumulate(n_tokens for _, _, n_tokens, _ in restored[:-1]),
    ]
    assert sorted((row[0] or 0, row[3]) for row in restored) == sorted(
        (doc_id or 0, ids_of(text)) for doc_id, text in rows
    )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(
    spark, tmp_path, encoder
):
    restored = TokenArchive.write(
        documents(spark, []), f"{tmp_path}/a", encoder, EOS_TOKEN_ID
    ).documents()
    assert restored.isEmpty() and restored.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenArchive.write(
            documents(spark, [(1, "text")]), f"{tmp_path}/a", encoder, EOS_TOKEN_ID
        )


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path, encoder):
    archive = TokenArchive.write(
        documents(spark, [(1, random_words(1, 900))]),
        f"{tmp_path}/a",
        encoder,
        EOS_TOKEN_ID,
    )
    # The copy is corrupted on purpose.
    corrupt_df = archive.frames.selectExpr(
        "* EXCEPT (frame)", "overlay(frame PLACING X'00FF00FF' FROM 700) AS frame"
    )
    corrupt_df.write.parquet(f"{tmp_path}/b/frames")
    Path(tmp_path, "b", "frequencies").symlink_to(tmp_path / "a" / "frequencies")
    with pytest.raises(PythonException, match="fails its checksum"):
        TokenArchive(spark, f"{tmp_path}/b").documents().collect()


def test_faulty_ranges_are_reported_and_intact_ranges_remain_readable(
    spark, tmp_path, encoder, ids_of
):
    texts = [" ".join(random_words(doc_id, 300)) for doc_id in range(8)]
    docs = documents(spark, list(enumerate(texts)))
    stream = [i for text in texts for i in ids_of(text)]
    valid_archive = TokenArchive.write(
        docs, f"{tmp_path}/a", encoder, EOS_TOKEN_ID, BlockLayout(2, 50), frame_bytes=1
    )
    frame_ranges = collect_sorted_rows(valid_archive.frames, "start", "stop")
    assert (
        len(frame_ranges) == 8
        and valid_archive.n_tokens == len(stream)
        and valid_archive.faults().isEmpty()
    )

    # The copy is corrupted on purpose: one frame in its second block, another in its checkpoints.
    frames = (
        frames_table := valid_archive.frames.orderBy("start").toArrow()
    ).to_pylist()
    payload_offset = 24 + 24 * -(-len(ids_of(texts[4])) // 100) + 4
    for frame_index, corrupt_offset in (
        (4, payload_offset + 4 * int.from_bytes(frames[4]["frame"][48:52], "little")),
        (5, 40),
    ):
        frames[frame_index]["frame"] = bytes(
            byte ^ (offset == corrupt_offset)
            for offset, byte in enumerate(frames[frame_index]["frame"])
        )
    Path(tmp_path, "b", "frames").mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([*frames[1:7], frames[2]], frames_table.schema),
        f"{tmp_path}/b/frames/all.parquet",
    )
    Path(tmp_path, "b", "frequencies").symlink_to(tmp_path / "a" / "frequencies")

    corrupt_archive = TokenArchive(spark, f"{tmp_path}/b")
    block_range = (frame_ranges[4][0] + 100, frame_ranges[4][0] + 200)
    expected_faults = {
        frame_ranges[0]: "lost",
        frame_ranges[2]: "repeated",
        block_range: "damaged",
        frame_ranges[5]: "damaged",
        frame_ranges[7]: "lost",
    }
    assert collect_sorted_rows(corrupt_archive.faults()) == [
        (*token_range, fault) for token_range, fault in expected_faults.items()
    ]
    for (_, start), (stop, _) in pairwise(expected_faults):
        assert [
            i
            for _, ids in collect_sorted_rows(corrupt_archive.span(start, stop))
            for i in ids
        ] == stream[start:stop]
    for read_fn, fault in (
        (corrupt_archive.documents, "lost"),
        (lambda: corrupt_archive.span(*frame_ranges[2]), "repeated"),
    ):
        with pytest.raises(CorruptFrameError, match=fault):
            read_fn()
