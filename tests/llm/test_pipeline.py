"""The corpus pipeline, stage by stage, on documents that are made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from scanlane.llm.queries import default_tokenizer_path
from scanlane.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LEAKED_WORDS = generate_words(random.Random(13), 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(LEAKED_WORDS))], "item_id bigint, text string"
    )
    benchmark_df.coalesce(1).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, data_dir):
    rng = random.Random(14)

    def generate_text(n_lines):
        return "\n".join(" ".join(generate_words(rng, 12)) for _ in range(n_lines))

    original_words = generate_words(rng, 300)
    footer = generate_text(15)
    duplicate_text = generate_text(8)
    texts = {
        1: " ".join(original_words),
        2: " ".join(make_near_duplicate(rng, original_words, 3)),
        3: duplicate_text,
        4: duplicate_text,
        5: f"{generate_text(20)}\n{footer}",
        6: f"{generate_text(20)}\n{footer}",
        7: " ".join(generate_words(rng, 80) + LEAKED_WORDS[5:20]),
        8: " ".join(f"{word}###" for word in generate_words(rng, 80)),
        9: generate_text(3_000),
        None: generate_text(6),
    }
    rows = [*texts.items(), (1, texts[1]), *enumerate(EDGE_CASE_TEXTS, 100)]
    docs = add_conflicting_columns(documents(spark, rows)).withColumns(
        {
            "n_chars": length("text").cast("bigint"),
            "n_lines": lit("mine"),
            "kept": lit(None).cast("int"),
        }
    )
    doc_ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 1, 2, 3, 4, 5, 6, 7, 9],
        "line_dedup": [None, 1, 1, 2, 3, 5, 6, 7, 9],
        "near_dedup": [None, 1, 1, 3, 5, 6, 7, 9],
        "decontaminate": [None, 1, 1, 3, 5, 6, 9],
        "tokenize": [None, 1, 1, 3, 5, 6, 9],
    }
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    result = docs.toArrow()
    for doc_id, text, n_chars, n_lines, ids in collect_sorted_rows(
        result, "doc_id", "text", "n_chars", "n_lines", "token_ids"
    ):
        assert len(text) < len(texts[6]) if doc_id == 6 else text == texts[doc_id]
        assert (n_chars, n_lines) == (len(text), "mine")
        assert list(ids) == tokenizer.encode(text, add_special_tokens=False).ids
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_null_and_empty_text_in_isolation(spark, data_dir, name):
    rows = [
        (None, None),
        (1, None),
        (1, None),
        (2, ""),
        (3, ""),
        (4, " \n\n "),
        (5, " \n\n "),
    ]
    docs = documents(spark, rows).withColumn("decoded", lit("mine"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).toArrow()
    expected = [] if name == "quality_rules" else [(*row, "mine") for row in rows]
    assert collect_sorted_rows(result, "doc_id", "text", "decoded") == expected
    if name == "tokenize":
        assert set(
            collect_sorted_rows(result, "token_ids", "n_tokens", "decoded_sha256")
        ) == {((), 0, sha256().hexdigest())}


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert (
        result.columns == ["doc_id", "text", "token_ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
