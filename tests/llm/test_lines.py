"""Content-defined chunks of lines, and the removal of the blocks that repeat. All text is made up for the test."""

import random
import re
from itertools import product

from pyspark.sql.functions import col, lit, xxhash64

from scanlane.llm import lines
from scanlane.llm.lines import split_into_chunks, remove_repeated_chunks
from scanlane.operators.skew import HOT_KEY_SETTING
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import collect_sorted_rows


def generate_lines(rng, count):
    return [" ".join(generate_words(rng, rng.randrange(1, 9))) for _ in range(count)]


def split_lines_with_trailing_blanks(text):
    """Split text into lines, attaching blank lines to the preceding non-blank line."""
    line_groups = []
    for line in text.split("\n"):
        line_groups.append(
            line
            if split_words(line) or not line_groups
            else f"{line_groups.pop()}\n{line}"
        )
    return line_groups


def compute_expected_chunks(text, line_hashes):
    """Split text before each line where the two-line rolling hash has a local minimum."""
    line_groups = split_lines_with_trailing_blanks(text)
    unsigned_hashes = [0, *(line_hashes[line] % 2**64 for line in line_groups)]
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for prev, curr in zip(unsigned_hashes, unsigned_hashes[1:])
    ]
    rolling_hashes = [value - 2**64 * (value >> 63) for value in rolling_hashes]
    candidates = range(2 if split_words(line_groups[0]) else 3, len(line_groups) - 1)
    boundaries = [
        0,
        *(
            n
            for n in candidates
            if rolling_hashes[n - 1] > rolling_hashes[n] <= rolling_hashes[n + 1]
        ),
        len(line_groups),
    ]
    return [
        "\n".join(line_groups[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def find_expected_duplicate_lines(rows, line_hashes):
    """Return (doc_id, line number) for each line in a later occurrence of a chunk or adjacent line pair."""
    first_end_by_block, duplicate_lines = {}, set()
    for doc_id, text in sorted(rows):
        doc_lines, blocks, start = text.split("\n"), [], 0
        for chunk in compute_expected_chunks(text, line_hashes):
            end = start + chunk.count("\n") + 1
            if sum(bool(split_words(line)) for line in doc_lines[start:end]) >= 2:
                blocks.append((start, end, end))
            start = end
        non_blank_indices = [
            line_no for line_no, line in enumerate(doc_lines) if split_words(line)
        ] + [len(doc_lines)]
        blocks += [
            (first, second + 1, next_start)
            for first, second, next_start in zip(
                non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
            )
        ]
        for start, end, removal_end in blocks:
            if first_end_by_block.setdefault(
                "\n".join(doc_lines[start:end]), (doc_id, end)
            ) <= (doc_id, start):
                duplicate_lines |= {
                    (doc_id, line_no) for line_no in range(start, removal_end)
                }
    return duplicate_lines


def test_removes_only_later_occurrences_of_chunks_and_line_pairs(spark, setting):
    setting(HOT_KEY_SETTING, 20)
    rng = random.Random(4)
    block = generate_lines(rng, 14)
    duplicate_doc = generate_lines(rng, 9)
    long_doc = generate_lines(rng, 5_000)
    texts = [
        generate_lines(rng, rng.randrange(6))
        + block
        + generate_lines(rng, rng.randrange(6))
        for _ in range(40)
    ]
    texts += [duplicate_doc] * 5 + [
        long_doc + long_doc[100:140],
        ["same"] * 30,
        ["alone"],
        ["alone"],
        ["", "alone", " ", ""] * 2,
    ]
    texts += [
        rng.choices(["", " \r", "a", "b", "\tc"], k=rng.randrange(1, 20))
        for _ in range(60)
    ]
    rows = build_rows_with_edge_cases(map("\n".join, texts))
    docs = documents(spark, rows)
    lines_df = documents(
        spark,
        {
            (0, line)
            for _, text in rows
            for line in split_lines_with_trailing_blanks(text or "")
        },
    )
    line_hashes = dict(collect_sorted_rows(lines_df.select("text", xxhash64("text"))))

    non_null_rows = {row for row in rows if None not in row}
    duplicate_lines = find_expected_duplicate_lines(non_null_rows, line_hashes)
    cleaned_lines = {}
    for doc_id, text in non_null_rows:
        cleaned_lines[doc_id] = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in duplicate_lines
        ]
    expected = []
    for doc_id, text in rows:
        lines_before = [] if text is None else text.split("\n")
        lines_after = cleaned_lines.get(doc_id, lines_before)
        expected.append(
            (
                doc_id,
                len(lines_before),
                len(lines_before) - len(lines_after),
                text and "\n".join(lines_after),
            )
        )

    result = remove_repeated_chunks(add_conflicting_columns(docs)).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "n_lines", "n_removed_lines", "text"
    ) == sort_rows(expected)
    assert sum(n_removed > 0 for _, _, n_removed, _ in expected) > 40
    assert_conflicting_columns_preserved(result)


def test_fully_removes_short_duplicate_blocks_at_any_position(spark):
    rng = random.Random(18)
    texts, expected = [], []
    for size, separator, _ in product(range(2, 7), ("\n", "\n\n", "\r\n \n"), range(4)):
        block = [" ".join(generate_words(rng, 5)) for _ in range(size)]
        for occurrence, (n_above, n_below) in enumerate(
            [(2, 2), (3, 3), (0, 2), (1, 1), (2, 0)]
        ):
            above = generate_lines(rng, n_above)
            below = generate_lines(rng, n_below)
            texts.append(
                "\n".join(
                    [*above, separator.join(block) + "\n" * (occurrence % 2), *below]
                )
            )
            expected.append("\n".join(above + below) if occurrence else texts[-1])
    result = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_chunks_remove_long_block_interior_and_line_pairs_only_its_edges(
    spark, monkeypatch
):
    rng = random.Random(22)
    block_counts = []
    original_later_copies = lines._later_copies

    def later_copies_spy(blocks, texts):
        block_counts.append(blocks.count())
        return original_later_copies(blocks, texts)

    monkeypatch.setattr(lines, "_later_copies", later_copies_spy)
    block = generate_lines(rng, 200)
    texts = [
        "\n".join(generate_lines(rng, 7) + block + generate_lines(rng, 7))
        for _ in range(2)
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts)))
    first_row, (n_removed, n_chunk_lines) = collect_sorted_rows(
        result, "n_removed_lines", "n_chunk_lines"
    )
    assert first_row == (0, 0) and n_removed == 200 and 185 < n_chunk_lines < 200
    n_chunks, n_pairs = block_counts
    assert n_chunks > 100 and n_pairs <= n_chunks + 2 * (n_removed - n_chunk_lines)


def test_joins_do_not_shuffle_text_and_unchanged_documents_are_not_staged(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(23)
    texts = ["\n".join(generate_lines(rng, 4)) for _ in range(500)]
    result = remove_repeated_chunks(documents(spark, enumerate(texts + texts[:20])))
    result.explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and len(re.findall(r"Exchange hashpartitioning\(doc_id", plan)) == 1
    )
    staged_files = [
        file for file in result.inputFiles() if re.search(r"_\d{5}\.c000", file)
    ]
    assert 40 <= spark.read.parquet(*staged_files).count() < 100


def test_keeps_first_occurrence_and_isolated_repeated_lines_within_document(spark):
    expected_by_input = {
        "a\nb\nc\na\nb\nd": "a\nb\nc\nd",
        "la\nla\nla\nla\nla": "la\nla",
        "ho\nho\nho": "ho\nho\nho",
        "title\ne\ntitle\nf\na": "title\ne\ntitle\nf\na",
    }
    result = remove_repeated_chunks(documents(spark, enumerate(expected_by_input)))
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_inserted_lines_change_only_nearby_chunks(spark):
    rng = random.Random(5)
    block = generate_lines(rng, 60)
    rows = [
        (shift, "\n".join(generate_lines(rng, shift) + block)) for shift in range(6)
    ]
    chunked_rows = collect_sorted_rows(
        documents(spark, rows).select("doc_id", split_into_chunks(col("text")))
    )
    assert [(doc_id, "\n".join(chunks)) for doc_id, chunks in chunked_rows] == rows
    assert all(chunk.count("\n") >= 1 for _, chunks in chunked_rows for chunk in chunks)
    assert (
        all(set(chunked_rows[0][1][2:]) <= set(chunks) for _, chunks in chunked_rows)
        and len(chunked_rows[0][1]) > 12
    )


def test_fully_removes_duplicate_text_with_any_paragraph_spacing(spark):
    rng = random.Random(15)
    spacings = [
        (prefix, separator, suffix)
        for prefix in ("", "\n \n")
        for separator in ("\n\n", "\r\n\r\n")
        for suffix in ("", "\n\n")
    ]
    texts = [
        prefix + separator.join(generate_lines(rng, 30)) + suffix
        for prefix, separator, suffix in spacings * 3
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(texts + [""] * len(texts))
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        lines.F,
        "xxhash64",
        lambda *cols: lit(7) if str(cols[0]) == "chunk" else original_xxhash64(*cols),
    )
    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")]
    result = remove_repeated_chunks(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "a\nb"),
        (2, "a\nB"),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
