"""Harmonic packing by exact round trip. All text is made up for the test."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from scanlane.llm.packing import (
    MIXED_SIZE_CLASS,
    PackingConfig,
    Segment,
    harmonic_bin_pack,
    pack_documents,
    pack_token_ids,
    with_model_inputs,
)
from scanlane.llm.queries import default_tokenizer_path, packed_segments
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def count_packed_tokens(sequences, config):
    """Validate the layout of each sequence and count occurrences of each (doc_id, position, token id)."""
    token_counts = Counter()
    rows = collect_sorted_rows(sequences, "sequence_id", "n_tokens", "tokens", "pieces")
    assert len({row[0] for row in rows}) == len(rows)
    for _, n_tokens, tokens, segments in rows:
        ids, n_used = np.frombuffer(tokens, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in segments:
            assert offset == n_used and 0 < length <= doc_tokens - start
            token_counts.update(
                (doc_id, start + i, ids[offset + i]) for i in range(length)
            )
            n_used += length
        assert n_used == n_tokens <= config.capacity
        assert ids[n_used:] == (
            []
            if n_used.bit_count() == 1
            else [config.pad_id] * (config.capacity - n_used)
        )
    return token_counts


def test_every_token_is_packed_exactly_once(spark, encode):
    rng = random.Random(26)
    config = PackingConfig(capacity=512, pad_id=7)
    texts = [
        " ".join(generate_words(rng, int(rng.lognormvariate(3, 1.3))))
        for _ in range(300)
    ]
    rows = build_rows_with_edge_cases([*texts, " ".join(generate_words(rng, 30_000))])
    docs = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 as sequence_id", "'mine' as pieces"
    )
    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode(text))
    )
    assert (
        count_packed_tokens(
            pack_documents(docs, default_tokenizer_path(), config), config
        )
        == expected
    )


def test_pack_token_ids_handles_nulls_large_ids_and_string_keys(spark):
    rows = [
        ("a", [5, None, 2**32 - 1]),
        ("b", None),
        (None, []),
        ("c", list(range(10, 30))),
    ]
    config = PackingConfig(capacity=6, end_id=9)
    result = pack_token_ids(
        spark.createDataFrame(rows, "doc_id string, token_ids array<bigint>").coalesce(
            1
        ),
        config,
    )
    expected_ids = {
        "a": [5, 2**32 - 1, 9],
        "b": [9],
        None: [9],
        "c": [*range(10, 30), 9],
    }
    assert count_packed_tokens(result, config) == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected_ids.items()
        for indexed_token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), default_tokenizer_path()).isEmpty()


def test_packed_segments_have_valid_checksums_and_low_padding(
    spark, sample_dir, encode
):
    ids_by_doc = {
        row["doc_id"]: np.array(encode(row["text"]), "<u4")
        for row in read_rows(sample_dir, "documents")
    }
    result = packed_segments(spark, sample_dir).toArrow()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in collect_sorted_rows(result):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for sequence_id, offset, length in collect_sorted_rows(
        result, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=200),
    st.integers(1, 128),
    st.integers(1, 12),
    st.floats(0, 1),
)
def test_class_k_bins_hold_k_segments_and_padding_stays_within_slack(
    sizes, capacity, classes, slack
):
    config = PackingConfig(capacity, classes=classes, slack=slack)
    segments = [
        Segment(n, 0, size, bytes(4 * length))
        for n, size in enumerate(sizes)
        for length in config.cut(size)
    ]
    bins = list(harmonic_bin_pack(segments, config))
    assert sum(
        segment.length for _, bin_segments in bins for segment in bin_segments
    ) == sum(sizes)
    paddings = [
        capacity - sum(segment.length for segment in bin_segments)
        for _, bin_segments in bins
    ]
    assert (
        min(paddings, default=0) >= 0
        and sum(
            padding > 0 and k == MIXED_SIZE_CLASS
            for (k, _), padding in zip(bins, paddings)
        )
        <= 1
    )
    for (k, bin_segments), padding in zip(bins, paddings):
        if k == classes:
            assert padding < capacity / classes
        elif k != MIXED_SIZE_CLASS:
            assert len(bin_segments) == k and all(
                capacity / (k + 1) < segment.length <= capacity / k
                for segment in bin_segments
            )
            assert padding <= capacity % k + sum(
                slack * segment.doc_tokens for segment in bin_segments
            )


def test_full_slack_splits_only_documents_over_capacity():
    config = PackingConfig(slack=1)
    assert all(list(config.cut(size)) == [size] for size in range(1, 2049))
    assert list(config.cut(5_000)) == [2048, 2048, 904]


@pytest.mark.parametrize("unfit", [-1, 2**32])
def test_rejects_token_ids_outside_uint32_range(spark, unfit):
    with pytest.raises(ValueError, match=f"token id {unfit} "):
        PackingConfig(end_id=unfit)
    with pytest.raises(PythonException, match=f"token id {unfit} "):
        pack_token_ids(spark.sql(f"select 1 as doc_id, array(5, {unfit}) as token_ids"))


@pytest.mark.parametrize("sizes", [[], [3], [0, 0, 1, 5, 5, 7, 9, 12, 12, 40, 2]])
def test_model_inputs_separate_segments_and_distinguish_padding_from_tokens_equal_to_pad_id(
    spark, sizes
):
    rows = [(doc_id, list(range(size))) for doc_id, size in enumerate(sizes)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, token_ids array<bigint>"
    ).coalesce(1)
    sequences = add_conflicting_columns(
        pack_token_ids(docs, PackingConfig(capacity=15, classes=4, slack=1))
    )
    result = with_model_inputs(
        sequences.selectExpr("*", "'mine' as input_ids")
    ).toArrow()
    assert result.num_rows == sequences.count()
    for tokens, segments, *model_inputs in collect_sorted_rows(
        result, "tokens", "pieces", "input_ids", "segment_ids", "position_ids"
    ):
        ids = np.frombuffer(tokens, "<u4").tolist()
        positions = [
            (segment_id, position_id)
            for segment_id, (_, _, length, *_) in enumerate(segments, 1)
            for position_id in range(length)
        ]
        positions += [(0, 0)] * (len(ids) - len(positions))
        assert list(zip(*model_inputs, strict=True)) == [
            (token, *position) for token, position in zip(ids, positions)
        ]
    if sizes:
        assert_conflicting_columns_preserved(result)
