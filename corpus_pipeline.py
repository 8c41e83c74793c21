"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns. Rows that share
a `doc_id` are kept or dropped together, rows with a null `doc_id` are never treated as duplicates, and
empty input yields empty output. Every stage loads each text fully into memory, however long it is,
and can use up to 20x its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from scanlane.llm.bpe import encode_documents
from scanlane.llm.columns import WORD_PATTERN, apply_preserving_columns
from scanlane.llm.decontamination import drop_contaminated
from scanlane.llm.jaccard import drop_near_duplicates
from scanlane.llm.lines import remove_repeated_chunks
from scanlane.llm.quality import drop_low_quality
from scanlane.llm.queries import build_quality_rules, default_tokenizer_path, read
from scanlane.session import spread
from scanlane.sources.scratch import staged_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts; see `build_quality_rules`."""
    return drop_low_quality(docs, build_quality_rules(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents left with no words, and recompute `n_chars`.

    Texts that were already null or had no words pass through unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return remove_repeated_chunks(df).filter(
            (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )

    deduped = apply_preserving_columns(spread(docs), deduplicate_lines)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Null and empty texts never match another document, so they are always kept.
    """
    return drop_near_duplicates(spread(docs), width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with an item in the `benchmark` table.

    Null and empty texts have no n-grams, so they are always kept.
    """
    return drop_contaminated(spread(docs), read(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_sha256`, a checksum of the decoded token IDs.

    Null and empty texts have no tokens and decode to an empty string. Only these three columns are overwritten.
    """
    return encode_documents(spread(docs), default_tokenizer_path(), with_checksum=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    return _run_stages(read(spark, sf_dir, "documents"), sf_dir)


@staged_result
def _run_stages(docs: DataFrame, sf_dir: str, count: int = len(STAGES)) -> DataFrame:
    """Run the first `count` stages. Once a stage's output is written, the previous stage's output is deleted."""
    if count > 1:
        docs = _run_stages(docs, sf_dir, count - 1)
    return STAGES[count - 1][1](docs.sparkSession, docs, sf_dir)
