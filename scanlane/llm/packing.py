"""Shuffle-free packing of tokenised documents into training sequences using harmonic bin packing.

A segment longer than 1/(k+1) of the capacity and at most 1/k of it belongs to size class k, and a
sequence of that class holds exactly k segments (Lee and Lee, "A simple on-line bin-packing algorithm",
1985). The last class takes all shorter segments, as many as fit. Classification is independent of other
documents, so each task packs its own partition in one streaming pass, with one open sequence per class.

Plain harmonic packing pads up to half of a sequence. Two kinds of split reduce that to about one percent:

- A segment that would leave too much of its slot empty is split to fill a slot of the next class exactly,
  and the remainder is reclassified.
- At the end of a partition, the open sequences are merged so that at most one remains partially filled.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from scanlane.llm.batches import (
    Batches,
    sizes_to_offsets,
    expand_ranges,
    release_memory,
    slice_batches,
    unpack_buckets,
    with_arrow_columns,
)
from scanlane.llm.bpe import TextEncoder, load_tokenizer
from scanlane.sources.scratch import stage

# Size class of the sequences built by merging the bins still open at the end of a partition.
MIXED_SIZE_CLASS = 0
ID_BYTES = 4

_ID_DTYPE = np.dtype("<u4")
_OUTPUT_BYTES = 4 * 2**20


def _validate_token_ids(ids: np.ndarray) -> None:
    if len(invalid_ids := ids[ids != ids.astype(_ID_DTYPE)]):
        raise ValueError(f"token id {invalid_ids[0]} is not an unsigned 32-bit integer")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token appended to each document.
        pad_id: Token used to pad a sequence to capacity. Sequences whose length is a power of two are not padded.
        classes: Number of size classes. The last holds segments of up to `capacity / classes` tokens.
        slack: Padding tolerated before a document is split again, as a fraction of its length.
            At 1 or above, documents are split only if they exceed the capacity or during the final merge.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    classes: int = 32
    slack: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and slack not negative"
            )
        _validate_token_ids(np.array([self.end_id, self.pad_id]))

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, doc_tokens: int) -> Iterator[int]:
        """Yield the segment lengths for a document of `doc_tokens` tokens."""
        remaining = doc_tokens
        while remaining:
            length = min(remaining, self.capacity)
            size_class = self.class_of(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.slack * doc_tokens
            ):
                length = self.capacity // (size_class + 1)
            yield length
            remaining -= length


class Segment(NamedTuple):
    """A contiguous span of a document's tokens, stored as little-endian 32-bit ids."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def split(self, length: int) -> tuple[Segment, Segment]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise each `text` in full and pack the ids in one pass. See `pack_token_ids` for the output schema.

    A null or empty text produces only the end token.
    """
    tokenizer = replace(
        load_tokenizer(tokenizer_path), trie=_NativeBpeEncoder(tokenizer_path)
    )

    def encode(batches: Batches) -> Iterator[tuple[pa.Array, pa.Array]]:
        with _gc_disabled():
            yield from (
                (batch["doc_id"], ids)
                for batch, ids in TextEncoder(tokenizer).encode_batches(batches)
            )

    return _encode_and_pack(
        docs.select("doc_id", "text").toDF("doc_id", "text"), encode, config
    )


def pack_token_ids(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack the `token_ids` of each `doc_id`, followed by the end token, into sequences.

    Returns one row per sequence: a unique `sequence_id`, its `size_class`, `n_tokens` excluding padding,
    the padded `tokens` as little-endian unsigned 32-bit ids, and its segments in `pieces`. Each segment has a
    `doc_id`, its `start` in that document, `length`, the document's `doc_tokens`, and its `offset` in the sequence.

    All input rows are packed, including duplicates and rows with a null `doc_id`. A null array is treated as
    empty, null ids are skipped, and an id outside the unsigned 32-bit range fails the job. A very long document
    spans several full sequences and is held in memory once. Other columns are ignored. The result is staged,
    so recomputation after executor loss cannot give two consumers different packings.
    """

    def validate_batches(batches: Batches) -> Iterator[list[pa.Array]]:
        for batch in batches:
            _validate_token_ids(*unpack_buckets(batch, "ids"))
            yield batch.columns

    ids = array_compact(coalesce(col("token_ids").cast("array<bigint>"), array()))
    ids_df = docs.select("doc_id", ids).toDF("doc_id", "ids")
    return _encode_and_pack(ids_df, validate_batches, config)


def with_model_inputs(sequences: DataFrame) -> DataFrame:
    """Add model input arrays to packed sequences, each with one element per token, including padding.

    `input_ids` holds the token ids. `segment_ids` numbers the segments from 1, so attention can be masked at
    document boundaries, and `position_ids` restarts at 0 in each segment. Both are 0 for padding, even if `pad_id`
    is a real token. The arrays are four times the size of `tokens`, so add them on read instead of storing them.
    """

    def build_model_inputs(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "tokens"):
            ids = np.frombuffer(
                b"".join(batch["tokens"].to_pylist()), _ID_DTYPE
            ).astype(np.int64)
            row_offsets = sizes_to_offsets(
                pc.binary_length(batch["tokens"]).to_numpy() // ID_BYTES
            )
            offsets, lengths = unpack_buckets(batch, "offsets", "lengths")
            segment_numbers, row_indices = expand_ranges(
                np.ones(len(batch), int), batch["lengths"].value_lengths().to_numpy()
            )
            positions, segment_indices = expand_ranges(
                np.zeros(len(lengths), int), lengths
            )
            token_indices = (row_offsets[row_indices] + offsets)[
                segment_indices
            ] + positions
            segment_ids, position_ids = np.zeros((2, len(ids)), np.int32)
            segment_ids[token_indices], position_ids[token_indices] = (
                segment_numbers[segment_indices],
                positions,
            )
            arrays = {
                "input_ids": ids,
                "segment_ids": segment_ids,
                "position_ids": position_ids,
            }
            yield {
                name: pa.ListArray.from_arrays(row_offsets, values)
                for name, values in arrays.items()
            }

    output_schema = (
        "input_ids array<bigint>, segment_ids array<int>, position_ids array<int>"
    )
    input_cols = {
        "tokens": col("tokens"),
        "offsets": col("pieces.offset"),
        "lengths": col("pieces.length"),
    }
    return with_arrow_columns(
        sequences, build_model_inputs, output_schema, **input_cols
    )


def harmonic_bin_pack(
    segments: Iterable[Segment], config: PackingConfig
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield (size class, segments) for each sequence as soon as it is full, then merge the remaining bins."""
    bins: dict[int, list[Segment]] = {}
    last_bin_tokens = 0
    for segment in segments:
        size_class = config.class_of(segment.length)
        if size_class == config.classes:
            if last_bin_tokens + segment.length > config.capacity:
                yield size_class, bins.pop(size_class)
                last_bin_tokens = 0
            last_bin_tokens += segment.length
        bins.setdefault(size_class, []).append(segment)
        if len(bins[size_class]) == size_class < config.classes:
            yield size_class, bins.pop(size_class)
    for merged in _fill_sequences(
        (segment for size_class in sorted(bins) for segment in bins[size_class]),
        config.capacity,
    ):
        yield MIXED_SIZE_CLASS, merged


class _NativeBpeEncoder:
    """Replacement for the encoder's trie, using `tokenizers` to produce the same ids faster for unseen words."""

    def __init__(self, tokenizer_path: str):
        self._model = Tokenizer.from_file(tokenizer_path).model

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        tokenize = self._model.tokenize
        return {word: [token.id for token in tokenize(word)] for word in words}


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Disable the cyclic GC, which would repeatedly scan the millions of short, acyclic lists that encoding allocates."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _fill_sequences(
    segments: Iterable[Segment], capacity: int
) -> Iterator[list[Segment]]:
    """Greedily fill sequences to capacity, splitting any segment that overflows."""
    sequence, remaining = [], capacity
    for segment in segments:
        while segment.length:
            head, segment = segment.split(remaining)
            sequence.append(head)
            remaining -= head.length
            if not remaining:
                yield sequence
                sequence, remaining = [], capacity
    if sequence:
        yield sequence


def _iter_segments(
    encoded_batches: Iterable[tuple[pa.Array, pa.Array]], config: PackingConfig
) -> Iterator[Segment]:
    for doc_ids, token_lists in encoded_batches:
        lengths = token_lists.value_lengths().to_numpy()
        ids = np.insert(
            token_lists.flatten().to_numpy().astype(_ID_DTYPE),
            sizes_to_offsets(lengths)[1:],
            config.end_id,
        )
        for doc_id, (start, end) in zip(
            doc_ids.to_pylist(), pairwise(sizes_to_offsets(lengths + 1).tolist())
        ):
            offset = start
            for length in config.cut(end - start):
                yield Segment(
                    doc_id,
                    offset - start,
                    end - start,
                    ids[offset : offset + length].tobytes(),
                )
                offset += length


def _build_sequence(
    size_class: int, segments: list[Segment], config: PackingConfig
) -> tuple:
    segment_metadata, n_tokens = [], 0
    for segment in segments:
        segment_metadata.append(
            (
                segment.doc_id,
                segment.start,
                segment.length,
                segment.doc_tokens,
                n_tokens,
            )
        )
        n_tokens += segment.length
    padding = config.pad_id.to_bytes(ID_BYTES, "little") * (
        0 if n_tokens.bit_count() == 1 else config.capacity - n_tokens
    )
    return (
        size_class,
        n_tokens,
        b"".join([*(segment.ids for segment in segments), padding]),
        segment_metadata,
    )


def _encode_and_pack(
    df: DataFrame, encode: Callable[[Batches], Iterable], config: PackingConfig
) -> DataFrame:
    """Apply `encode` to each partition's batches and pack the resulting (doc_ids, token id lists) pairs."""
    segment_ddl = f"doc_id: {df.dtypes[0][1]}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    schema = StructType.fromDDL(
        f"size_class int, n_tokens bigint, tokens binary, pieces array<struct<{segment_ddl}>>"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def pack_partition(batches: Batches) -> Batches:
        buffer = []
        for size_class, segments in harmonic_bin_pack(
            _iter_segments(encode(batches), config), config
        ):
            buffer.append(_build_sequence(size_class, segments, config))
            if len(buffer) * config.capacity * ID_BYTES >= _OUTPUT_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
        release_memory()

    return stage(
        df.mapInArrow(pack_partition, schema).select(
            monotonically_increasing_id().alias("sequence_id"), "*"
        )
    )
