"""Store a corpus as a single stream of token ids, compressed with a static rANS codec and readable in parallel.

An archive is a folder with two Parquet tables, so Spark handles file commits, splitting and pruning:

- ``frames`` is partitioned by ``shard``, and the shards hold ascending ranges of ``doc_id``. Each row is one binary
  ``frame`` (see ``rans``) of whole documents, with their ``doc_ids`` and ``lengths`` and the frame's ``start`` and
  ``stop`` offsets in the stream.
- ``frequencies`` is the frequency table shared by all frames, built from the global token counts. It is written last,
  so an archive left by an interrupted job cannot be opened.

Texts are shuffled once, to sort them, and tokenized once. Only per-token and per-shard counts reach the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.batches import (
    VALID_TEXT,
    sizes_to_offsets,
    broadcast_object,
    iter_slices,
    to_list_array,
)
from wattloom.llm.rans import (
    RansCodec,
    CorruptFrameError,
    BlockLayout,
    normalize_frequencies,
)
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.tokenizing import TextEncoder
from wattloom.operators.aggregates import aggregate
from wattloom.sources.files import scratch_scope
from wattloom.sources.saved_tables import LARGE_ROW_WRITE_OPTIONS

_FRAMES, _FREQUENCIES = "frames", "frequencies"


def _tokenize_to_frames(
    docs: DataFrame, encoder: TextEncoder, end_id: int, frame_bytes: int
) -> DataFrame:
    """Tokenize documents into one row per uncompressed frame.

    Each row has the frame's ``offset`` within its ``shard``, its raw ``ids``, and the distinct ids (``seen``) with
    their ``counts``.
    """
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for frame_slice in iter_slices(
                pc.binary_length(batch["text"]).to_numpy(), frame_bytes, len(batch)
            ):
                rows = batch[frame_slice]
                ids, doc_offsets = broadcast_encoder.value.encode(rows["text"])
                ids = np.insert(ids, doc_offsets[1:], end_id)
                counts = np.bincount(ids)
                distinct_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "shard": rows["shard"][:1],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["doc_id"]
                        ),
                        "lengths": [np.diff(doc_offsets) + 1],
                        "offset": [offset],
                        "size": [len(ids)],
                        "seen": [distinct_ids],
                        "counts": [counts[distinct_ids]],
                        "ids": [
                            ids.astype(np.min_scalar_type(distinct_ids[-1])).tobytes()
                        ],
                    }
                )
                offset += len(ids)

    keyed_df = docs.selectExpr(
        "doc_id", "xxhash64(text) AS tie", f"{VALID_TEXT} AS text"
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    schema = f"""shard int, doc_ids array<{docs.schema["doc_id"].dataType.simpleString()}>, lengths array<bigint>,
        offset bigint, size bigint, seen array<bigint>, counts array<bigint>, ids binary"""
    return sorted_df.selectExpr(
        "spark_partition_id() AS shard", "doc_id", "text"
    ).mapInArrow(tokenize_partition, schema)


def _sum_by_index(pairs_df: DataFrame) -> np.ndarray:
    """Sum the second column into a dense array indexed by the first column, a zero-based token id or shard."""
    totals = aggregate(
        pairs_df.toDF("key", "value"), ["key"], {"total": "sum(value)"}
    ).toArrow()
    keys = totals["key"].to_numpy()
    dense_totals = np.zeros(keys.max(initial=-1) + 1, np.int64)
    dense_totals[keys] = totals["total"].to_numpy()
    return dense_totals


def _compress_frames(
    raw_frames: DataFrame, frequencies: np.ndarray, layout: BlockLayout
) -> DataFrame:
    shard_starts = sizes_to_offsets(_sum_by_index(raw_frames.select("shard", "size")))
    broadcast_state = broadcast_object(
        raw_frames.sparkSession, (RansCodec(frequencies), shard_starts)
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec, starts = broadcast_state.value
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            shard, offset, size, ids = (
                row[name][0].as_py() for name in ("shard", "offset", "size", "ids")
            )
            start = starts[shard] + offset
            frame = codec.encode(np.frombuffer(ids, f"u{len(ids) // size}"), layout)
            passthrough = {name: row[name] for name in ("shard", "doc_ids", "lengths")}
            yield pa.record_batch(
                passthrough
                | {"start": [start], "stop": [start + size], "frame": [frame]}
            )

    schema = f"{raw_frames.schema[:3].toDDL()}, start bigint, stop bigint, frame binary"
    return raw_frames.drop("seen", "counts").mapInArrow(compress_partition, schema)


def _find_gaps_and_overlaps(frames: DataFrame, start: int, stop: int) -> DataFrame:
    """Return the ranges within ``[start, stop)`` that are not covered by exactly one of the intersecting ``frames``.

    Each frame's end cancels the next frame's start, so only two rows per missing or duplicated file remain to sort.
    """
    frame_deltas = frames.selectExpr(
        f"stack(2, greatest(start, {start:d}L), 1, least(stop, {stop:d}L), -1) AS (start, step)"
    )
    boundary_deltas = frames.sparkSession.sql(
        f"VALUES ({start:d}L, -1), ({stop:d}L, 1)"
    )
    net_deltas = aggregate(
        frame_deltas.union(boundary_deltas), ["start"], {"step": "sum(step)"}
    ).where("step != 0")
    window = "OVER (ORDER BY start)"
    ranges = net_deltas.selectExpr(
        "start", f"lead(start) {window} AS stop", f"sum(step) {window} AS excess"
    )
    return ranges.where("excess != 0").selectExpr(
        "start", "stop", "if(excess < 0, 'lost', 'repeated') AS fault"
    )


class TokenArchive:
    """An archive of ``n_tokens`` ids in a folder. Reading a missing or corrupt range raises ``CorruptFrameError``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        frequencies_df = spark.read.parquet(f"{folder}/{_FREQUENCIES}")
        self.frames = spark.read.schema(
            frequencies_df.schema["id"].metadata[_FRAMES]
        ).parquet(f"{folder}/{_FRAMES}")
        frequency_table = frequencies_df.toArrow().sort_by("id")
        self.n_tokens = int(frequency_table["count"].to_numpy().sum())
        self._codec = broadcast_object(
            spark, RansCodec(frequency_table["frequency"].to_numpy())
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TextEncoder,
        end_id: int,
        layout: BlockLayout = BlockLayout(),
        frame_bytes: int = 4 << 20,
    ) -> "TokenArchive":
        """Write the token ids of each ``text``, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

        A frame holds about ``frame_bytes`` of text; a longer text is never split. A null or empty text produces only
        ``end_id``. Null ``doc_id`` values sort first, ties are broken by a hash of the text, and duplicate rows are
        all written. Extra columns are ignored, and an empty DataFrame produces an archive with no frames.
        """
        spark = docs.sparkSession
        with scratch_scope():
            tokenized_df = _tokenize_to_frames(docs, encoder, end_id, frame_bytes)
            raw_frames = MaterializedResult(
                tokenized_df,
                "token-ids",
                options=LARGE_ROW_WRITE_OPTIONS | {"compression": "zstd"},
            ).rows
            counts = _sum_by_index(
                raw_frames.selectExpr("inline(arrays_zip(seen, counts))")
            )
            frames = _compress_frames(
                raw_frames, frequencies := normalize_frequencies(counts), layout
            ).sortWithinPartitions("shard", "start")
            frames.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
                f"{folder}/{_FRAMES}", partitionBy="shard", compression="none"
            )
        frequency_table = pa.table(
            {"id": np.arange(len(counts)), "count": counts, "frequency": frequencies}
        )
        # Store the frames schema as column metadata, since an empty archive has no frame files to infer it from.
        frequencies_df = spark.createDataFrame(frequency_table).withMetadata(
            "id", {_FRAMES: frames.schema.toDDL()}
        )
        frequencies_df.coalesce(1).write.parquet(f"{folder}/{_FREQUENCIES}")
        return cls(spark, folder)

    def _frames_of(self, start: int, stop: int) -> DataFrame:
        """Return the frames that intersect ``[start, stop)``, after checking their offsets for gaps and overlaps."""
        start = max(start, 0)
        stop = max(min(stop, self.n_tokens), start)
        matching_frames = self.frames.where(
            f"stop > {start:d} AND start < {stop:d} AND {start < stop}"
        )
        if first_fault := _find_gaps_and_overlaps(matching_frames, start, stop).first():
            raise CorruptFrameError(
                f"the ids from {first_fault.start} to before {first_fault.stop} are {first_fault.fault}"
            )
        return matching_frames

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        ``ids`` includes the end id. It is an array, or if ``packed`` a binary value of little-endian unsigned 32-bit
        integers.
        """
        codec = self._codec

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, lengths, start, frame in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids = codec.value.decode(frame.as_py()).astype("<i4")
                offsets = sizes_to_offsets(lengths.values.to_numpy())
                if packed:
                    buffers = [
                        None,
                        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
                        pa.py_buffer(ids),
                    ]
                    ids_column = pa.Array.from_buffers(
                        pa.binary(), len(lengths), buffers
                    )
                else:
                    ids_column = to_list_array(ids, offsets)
                position_columns = {
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids.values, **position_columns, "ids": ids_column}
                )

        id_type = self.frames.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return (
            self._frames_of(0, self.n_tokens)
            .select("doc_ids", "lengths", "start", "frame")
            .mapInArrow(decode_documents, schema)
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per intersecting frame.

        Other frames are pruned using Parquet statistics, and unneeded blocks within a frame are skipped using its
        checkpoints.
        """
        codec = self._codec

        def decode_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for frame_start, frame in (
                (a.as_py(), b.as_py())
                for batch in batches
                for a, b in zip(*batch.columns)
            ):
                ids = codec.value.decode(
                    frame, max(start - frame_start, 0), stop - frame_start
                )
                yield pa.record_batch(
                    {"start": [max(start, frame_start)], "ids": [ids.astype(np.int32)]}
                )

        return (
            self._frames_of(start, stop)
            .select("start", "frame")
            .mapInArrow(decode_span, "start bigint, ids array<int>")
        )

    def faults(self) -> DataFrame:
        """Return each unreadable range as ``start``, ``stop`` and ``fault``. ``span`` can still read all other ranges.

        A range is ``lost`` if its file is missing and ``repeated`` if its file is duplicated. A ``damaged`` range is a
        single block that fails its checksum, or a whole frame if its checkpoints do. An intact archive returns no
        rows. A file that is not valid Parquet raises an error; once it is removed, its range is reported as lost.
        """
        codec = self._codec

        def find_damaged_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in zip(*batch.columns)):
                start, stop, frame = (value.as_py() for value in row)
                try:
                    spans = codec.value.damaged_spans(frame)
                except CorruptFrameError:
                    spans = [(0, stop - start)]
                yield pa.record_batch(
                    list(start + np.array(spans, np.int64).reshape(-1, 2).T),
                    ["start", "stop"],
                )

        damaged_df = self.frames.select("start", "stop", "frame").mapInArrow(
            find_damaged_spans, "start bigint, stop bigint"
        )
        return _find_gaps_and_overlaps(self.frames, 0, self.n_tokens).union(
            damaged_df.selectExpr("*", "'damaged'")
        )
