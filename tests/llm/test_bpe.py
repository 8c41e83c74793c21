"""Tests for trie-based BPE against the tokenizers library and a naive sequential-merge implementation."""

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scanlane.llm import bpe
from scanlane.llm.bpe import decode_documents, encode_documents
from scanlane.llm.bpe_trie import TrieEncoder
from scanlane.llm.queries import default_tokenizer_path, token_digests
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def test_token_ids_and_decoded_text_match_reference_tokenizer(
    spark, setting, sample_dir, library
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(7)
    texts = [row["text"] for row in read_rows(sample_dir, "documents")[:200]]
    texts += [
        "it's we'RE 'll''s",
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
        "x</w> </w>",
        "a ́b",
    ]
    texts += [
        "a" * 20_001,
        "ha" * 5_000,
        "!" * 999,
        "".join(rng.choices("etaoin", k=30_000)),
    ]
    # Cover all Unicode scripts, including unassigned code points, plus random strings of those characters.
    chars = [
        chr(code_point)
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        " a".join(chars),
        *("".join(rng.choices(chars[:3_000] + [" "] * 300, k=200)) for _ in range(50)),
    ]
    latin_letters = [letter for letter in map(chr, range(0x260)) if letter.isalpha()]
    texts += [
        " ".join(
            "".join(rng.choices(latin_letters, k=3))
            + rng.choice(["", ".", "?", "'s", ".."])
            for _ in range(5_000)
        )
    ]
    rows = build_rows_with_edge_cases(texts)
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = sort_rows(
        (doc_id, len(ids), tuple(ids), library.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(rows, expected_ids)
    )
    docs = add_conflicting_columns(documents(spark, rows))
    result = encode_documents(
        docs, default_tokenizer_path(), with_decoded=True
    ).toArrow()
    assert (
        collect_sorted_rows(result, "doc_id", "n_tokens", "token_ids", "decoded")
        == expected
    )
    assert_conflicting_columns_preserved(result)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    expected = sort_rows(
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("_MEMORY_BYTES", 20_000),
        ("_spelling_hashes", lambda words: np.zeros(len(words), np.uint64)),
    ],
)
def test_full_cache_or_hash_collisions_do_not_change_token_ids(
    monkeypatch, sample_dir, library, name, value
):
    monkeypatch.setattr(bpe, name, value)
    encoder = bpe.TextEncoder(bpe.load_tokenizer(default_tokenizer_path()))
    for text in [
        row["text"] or "" for row in read_rows(sample_dir, "documents")[:30]
    ] * 2:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text, add_special_tokens=False).ids
        ]


def test_decoding_skips_null_and_unknown_ids(spark, library):
    id_lists = [[3306, 49407, 320], [], None, [None, 320, -1, 10**6, 64]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    )
    result = decode_documents(encoded_df, default_tokenizer_path())
    valid_ids = [id_lists[0], [], [], [320, 64]]
    assert collect_sorted_rows(result, "n", "decoded") == [
        (n, library.decode(ids, False)) for n, ids in enumerate(valid_ids)
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), default_tokenizer_path()).isEmpty()


def test_rejects_non_bpe_tokenizer(spark, tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(
            {"model": {"type": "WordPiece"}, "added_tokens": [], "decoder": None}
        )
    )
    with pytest.raises(ValueError, match="not a plain BPE"):
        encode_documents(documents(spark, []), str(path))


def apply_merges_sequentially(word, merges):
    symbols = [*word[:-1], word[-1] + "$"]
    while candidates := [
        (merges.index(pair), n)
        for n, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(), st.sets(st.text("ab", min_size=1, max_size=14), max_size=30))
def test_trie_encoder_matches_sequential_merges_for_any_merge_list(seed, words):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if "$" not in left and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    encoded = TrieEncoder(
        {token: n for n, token in enumerate(tokens)}, merges, "$"
    ).encode(words)
    assert {word: [tokens[n] for n in ids] for word, ids in encoded.items()} == {
        word: apply_merges_sequentially(word, merges) for word in words
    }


def test_shared_prefix_is_encoded_once(monkeypatch):
    encoder = TrieEncoder({"a": 0, "b": 1, "a$": 2, "b$": 3}, [], "$")
    calls = []
    monkeypatch.setattr(encoder, "_grown", lambda *args: calls.append(args))
    encoder.encode(["a" * 100 + suffix for suffix in ("aa", "ab", "ba", "bb")])
    assert len(calls) == 100 + 2 + 4
