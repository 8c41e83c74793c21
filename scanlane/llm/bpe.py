"""Encode documents as BPE token ids and decode them, without a shuffle.

Each task deduplicates the words in its text, encodes the uncached ones in a single trie traversal (see
`bpe_trie`), and reassembles the ids into documents. The `tokenizers` library is only used to normalise and
pre-tokenize the distinct words, so that its Unicode tables apply; the output is identical to the library's.

A task processes two megabytes of text at a time and retains no state after it ends. A longer text is loaded
in full, which takes about twenty times its size in memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from scanlane.llm.batches import (
    Batches,
    as_bytes,
    sizes_to_offsets,
    expand_ranges,
    mix_hash64,
    slice_batches,
    split_words,
    with_arrow_columns,
)
from scanlane.llm.bpe_trie import TrieEncoder

# Size limit for the tokenizer file, since its tables are shipped to the tasks.
_MAX_TOKENIZER_FILE_BYTES = 64 * 2**20
_SLICE_BYTES = 2 * 2**20
# Per-task size limit for the cache of words and their token ids.
_MEMORY_BYTES = 16 * 2**20
# The first code point after the Latin letters, none of which combines with the preceding character.
_LATIN_END = 0x250
_TRAILING_PUNCTUATION = ".,;:!?"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenizerTables:
    """Tokenizer data needed by tasks: merges, id-to-token table, special token ids and pre-tokenization config."""

    trie: TrieEncoder
    vocabulary: pa.Array
    specials: dict[str, int]
    splitting: str


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    with_decoded: bool = False,
    with_checksum: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, adding `token_ids` and the token count `n_tokens`.

    Null or whitespace-only text has no tokens. Special tokens present in the text are
    recognised, but none are added, and no truncation or padding is applied.

    Args:
        tokenizer_path: The JSON file of a byte-level BPE tokenizer that uses an end-of-word suffix and
            drops whitespace. It is read on the driver.
        with_decoded: Also add the `decoded` column of `decode_documents`, in the same pass.
        with_checksum: Also add `decoded_sha256`, the digest of the decoded text, so the text need not leave the task.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def encode(batches: Batches) -> Iterator[dict]:
        for _, ids in TextEncoder(tokenizer).encode_batches(batches):
            columns = {"token_ids": ids, "n_tokens": ids.value_lengths()}
            if with_decoded or with_checksum:
                columns["decoded"] = _decode(ids, tokenizer.vocabulary)
            if with_checksum:
                columns["decoded_sha256"] = [
                    sha256(text).hexdigest() for text in as_bytes(columns["decoded"])
                ]
            yield columns

    extra_schema = (
        ", decoded string" * with_decoded + ", decoded_sha256 string" * with_checksum
    )
    return with_arrow_columns(
        docs,
        encode,
        f"token_ids array<int>, n_tokens bigint{extra_schema}",
        text=col("text"),
    )


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded`: the tokens for `token_ids`, including special tokens, joined by spaces.

    This matches the behaviour of a tokenizer with no decoder section. Null or unknown ids are
    skipped, and a null array decodes to an empty string.
    """
    vocabulary = load_tokenizer(tokenizer_path).vocabulary

    def decode(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "ids", _SLICE_BYTES // 4):
            yield {"decoded": _decode(batch["ids"], vocabulary)}

    return with_arrow_columns(docs, decode, "decoded string", ids=col("token_ids"))


def load_tokenizer(path: str) -> TokenizerTables:
    """Load a tokenizer file into compact tables that are a fraction of the size of the parsed JSON."""
    with open(path, "rb") as file:
        content = file.read(_MAX_TOKENIZER_FILE_BYTES + 1)
    if len(content) > _MAX_TOKENIZER_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    config = json.loads(content)
    model = config["model"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token["normalized"] or token["single_word"] for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or not model.get("end_of_word_suffix")
        or config["decoder"]
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain BPE tokenizer with word ends")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token
        for token, token_id in {**model["vocab"], **special_tokens}.items()
    }
    return TokenizerTables(
        TrieEncoder(model["vocab"], merges, model["end_of_word_suffix"]),
        pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        ),
        special_tokens,
        json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        ),
    )


def _decode(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), " ")


class TextEncoder:
    """Per-task text encoder with a bounded cache of previously encoded words."""

    def __init__(self, tokenizer: TokenizerTables):
        self._trie = tokenizer.trie
        self._splitter = _PreTokenizer(tokenizer)
        self._memory = _WordCache()
        self._specials = {
            f" {token}": [token_id] for token, token_id in tokenizer.specials.items()
        }

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Slice the batches and yield each slice with the token ids of its `text` column."""
        return (
            (batch, self.encode(batch["text"]))
            for batch in slice_batches(batches, limit=_SLICE_BYTES)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        stems = self._splitter.stems(words.dictionary)
        distinct_stems = stems.values.dictionary_encode()
        ids = self._memory.recall(distinct_stems.dictionary, self._encode_words)
        ids = _concat_lists(ids.take(distinct_stems.indices), stems.offsets)
        return _concat_lists(ids.take(words.indices), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_pieces = [
            self._splitter.pieces(word.decode(errors="replace"))
            for word in as_bytes(words)
        ]
        pieces = list(chain.from_iterable(word_pieces))
        ids = self._trie.encode(set(pieces) - self._specials.keys()) | self._specials
        return _concat_lists(
            pa.array([ids[piece] for piece in pieces], _TOKEN_IDS_TYPE),
            sizes_to_offsets(list(map(len, word_pieces))),
        )


class _WordCache:
    """Array-backed cache of token ids by word. Lookups binary-search sorted hashes, then compare the bytes."""

    def __init__(self) -> None:
        # The first entry is a sentinel. Its hash sorts last, so every search returns a valid index.
        self._words = pa.array([""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct words. Cache misses are encoded, and cached if they fit."""
        hashes = _spelling_hashes(words)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        indices = np.empty(len(words), np.int32)
        indices[order] = self._places[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode_fn(words.take(misses))])
        if self._words.nbytes + words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
            self._places = np.insert(self._places, slots[is_miss], indices[misses])
        return ids.take(indices)


def _spelling_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs. Words must be non-empty."""
    sizes = pc.binary_length(words).to_numpy()
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_buffer()
    positions, _ = expand_ranges(np.ones(len(sizes), np.int64), sizes)
    byte_hashes = mix_hash64(
        mix_hash64(positions << 8 | np.frombuffer(buffer, np.uint8))
    )
    return np.add.reduceat(byte_hashes, sizes_to_offsets(sizes)[:-1])


class _PreTokenizer:
    """Normalises and pre-tokenizes words exactly as the `tokenizers` library does.

    Most words are Latin letters with an optional trailing punctuation mark. These take a fast path
    that uses a lookup table, built by calling the library once per character.
    """

    def __init__(self, tokenizer: TokenizerTables):
        hf_tokenizer = Tokenizer.from_str(tokenizer.splitting)
        self._normalise = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(tokenizer.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Exclude the first character of every special token, so a fast-path word cannot contain one.
        safe_chars = set(map(chr, range(_LATIN_END))) - {
            token[:1] for token in tokenizer.specials
        }
        probes = {
            letter: self._ask_library(f"a{letter}a")
            for letter in sorted(safe_chars)
            if letter.isalpha()
        }
        char_map = {
            letter: pieces[0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        self._spelling = str.maketrans(char_map)
        letters_pattern = f"[{''.join(char_map)}]+"
        self._stops = [
            punct
            for punct in _TRAILING_PUNCTUATION
            if punct in safe_chars and self._ask_library(f"a{punct}") == ["a", punct]
        ]
        self._caseless = all(
            char_map.get(letter, 0) == char_map.get(letter.lower())
            for letter in ascii_uppercase
        )
        self._only_letters = re.compile(letters_pattern).fullmatch
        self._plain = (
            f"^{letters_pattern}({''.join(f'[{punct}]|' for punct in self._stops)})$"
        )

    def stems(self, words: pa.Array) -> pa.ListArray:
        """Reduce each word to one or two more frequent strings with the same ids: "Word," becomes "word" and ","."""
        is_plain = pc.match_substring_regex(words, self._plain)
        trimmed = pc.ascii_rtrim(words, "".join(self._stops))
        base_words = pc.if_else(
            is_plain, pc.ascii_lower(trimmed) if self._caseless else trimmed, words
        )
        has_punct = pc.less(pc.binary_length(base_words), pc.binary_length(words))
        punctuation = pc.utf8_slice_codeunits(words.filter(has_punct), -1)
        has_punct = has_punct.to_numpy(zero_copy_only=False)
        order = np.insert(
            np.arange(len(words)),
            np.flatnonzero(has_punct) + 1,
            len(words) + np.arange(len(punctuation)),
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_punct + 1),
            pa.concat_arrays([base_words, punctuation]).take(order),
        )

    def pieces(self, word: str) -> list[str]:
        """Split a word into pre-tokens and special tokens. Special tokens are marked with a leading space."""
        if self._only_letters(word):
            return [word.translate(self._spelling)]
        parts = enumerate(self._special.split(word))
        return [
            piece
            for i, part in parts
            for piece in ([f" {part}"] if i % 2 else self._ask_library(part))
        ]

    def _ask_library(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalise(text))]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
