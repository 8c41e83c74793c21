"""Queries that run each corpus operator over its full input table in a data directory, with output digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from scanlane.llm.bpe import encode_documents
from scanlane.llm.chat import format_chats
from scanlane.llm.columns import bind_once, long_array_literal, extract_words
from scanlane.llm.decontamination import find_contamination
from scanlane.llm.insults import PRIOR_WEIGHTS, learn_word_weights
from scanlane.llm.jaccard import similarity_components
from scanlane.llm.language import identify_languages, train_language_model
from scanlane.llm.lines import remove_repeated_chunks
from scanlane.llm.packing import ID_BYTES, PackingConfig, pack_documents
from scanlane.llm.quality import (
    FORM_RULES,
    REPETITIVE,
    TOO_SHORT,
    Rule,
    abuse_rule,
    passes_all_rules,
    evaluate_quality,
)
from scanlane.llm.sharding import assign_shards
from scanlane.llm.substrings import remove_repeated_passages
from scanlane.llm.vector_codes import encode_vectors, train_codebooks
from scanlane.llm.vectors import to_fixed_point
from scanlane.llm.warc import read_archive, write_archive
from scanlane.llm.whitening import Moments, fit_whitening, identity_error, whiten
from scanlane.operators.skew import join_groups
from scanlane.queries.dataset import get_input_path, create_temp_output
from scanlane.session import spread
from scanlane.sources.folders import Folder
from scanlane.sources.scratch import stage

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(get_input_path(data_dir, table))


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_quality_rules(docs: DataFrame, data_dir: str) -> list[Rule]:
    """Build the default quality rules, learning abuse weights from the `labels` table if it exists."""
    spark = docs.sparkSession
    has_labels = Folder(spark, get_input_path(data_dir, "labels")).exists()
    learned_weights = (
        learn_word_weights(docs, read(spark, data_dir, "labels")) if has_labels else {}
    )
    priors = {
        word: weight
        for word, weight in PRIOR_WEIGHTS.items()
        if weight > learned_weights.get(word, 0)
    }
    return [*FORM_RULES, abuse_rule(learned_weights | priors)]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_components(
        _load_documents(spark, data_dir), width=3, threshold=0.9
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(
        read(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_languages(_load_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one."""
    doc_stats_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_stats_df, 8).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return the record metadata."""
    path = create_temp_output(spark)
    write_archive(read(spark, data_dir, "pages"), path)
    records_df = read_archive(spark, path, with_payload=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it is too short or repetitive, and whether it passes all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rules = build_quality_rules(read(spark, data_dir, "documents"), data_dir)
    evaluated_df = evaluate_quality(
        _load_documents(spark, data_dir), rules, report=report
    )
    base_failed = ~passes_all_rules([TOO_SHORT, REPETITIVE], report)
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding duplicates and earlier snapshots of other conversations."""
    return format_chats(read(spark, data_dir, "conversations"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurs earlier in the corpus, and hash the remaining words."""
    deduped_df = remove_repeated_passages(_load_documents(spark, data_dir), window=20)
    words_digest = _digest(extract_words(col("text")), " ").alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", words_digest)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through the tokenizer, and hash both the token ids and the decoded text."""
    encoded_df = encode_documents(
        _load_documents(spark, data_dir), default_tokenizer_path(), with_checksum=True
    )
    ids_digest = _digest(col("token_ids").cast("array<string>"), " ").alias(
        "ids_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", ids_digest, "decoded_sha256")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item, and summarise the matching items."""
    contamination_df = find_contamination(
        _load_documents(spark, data_dir), read(spark, data_dir, "benchmark"), window=10
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every block of lines that occurs earlier in the corpus, and return each document's remaining text."""
    deduped_df = remove_repeated_chunks(_load_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed_lines", "n_chunk_lines", "text"
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each segment with a checksum of its packed ids."""
    sequences_df = pack_documents(
        _load_documents(spark, data_dir),
        default_tokenizer_path(),
        PackingConfig(capacity=2048, end_id=1),
    )

    def with_checksum(segment: Column) -> Column:
        ids = substring(
            "tokens", segment["offset"] * ID_BYTES + 1, segment["length"] * ID_BYTES
        )
        return segment.withField("ids_crc32", crc32(ids))

    segments_df = sequences_df.select(
        "sequence_id", "size_class", inline(transform("pieces", with_checksum))
    )
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embeddings to eight components, and return one row per vector and component with the whitening error.

    Values are converted to integers offset by 100,000, where computing covariance without centring loses precision.
    """
    vectors_df = _load_integer_embeddings(spark, data_dir, offset=100_000)
    model = fit_whitening(vectors_df, components=8)
    whitened_df = stage(
        whiten(vectors_df, model).select(
            "vec_id", _scaled_squared_distance(model.moments), "whitened"
        )
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to a four-byte code, and report the squared error per vector and per label."""
    vectors_df = _load_integer_embeddings(spark, data_dir)
    codebooks = train_codebooks(vectors_df, parts=4, entries=256, rounds=4)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = stage(
        encode_vectors(vectors_df, codebooks).select(
            "vec_id", "code", "error", struct("label").alias("kind")
        )
    )
    label_stats_df = encoded_df.groupBy("kind").agg(
        try_sum("error").alias("label_error"), count("*").alias("size")
    )
    return join_groups(encoded_df, label_stats_df, ["kind"], "size").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _load_integer_embeddings(
    spark: SparkSession, data_dir: str, offset: int = 0
) -> DataFrame:
    """Load embeddings as fixed-point integers, staged to avoid repeating the conversion in every filter of every pass."""
    embeddings_df = read(spark, data_dir, "embeddings")
    return stage(
        embeddings_df.withColumn(
            "embedding", to_fixed_point(col("embedding"), 1024, offset)
        )
    )


def _scaled_squared_distance(moments: Moments) -> Column:
    """Return the exact squared distance from the mean, scaled by the squared count, or null on 64-bit overflow."""

    def squared_deviation(value: Column, total: Column) -> Column:
        return bind_once(
            try_subtract(try_multiply(value, lit(moments.count)), total),
            lambda d: try_multiply(d, d),
        )

    squares = zip_with("embedding", long_array_literal(moments.sums), squared_deviation)
    return aggregate(
        squares, lit(0).cast("bigint"), lambda acc, x: try_add(acc, x)
    ).alias("deviation")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents")).select("doc_id", "text")


def _digest(items: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, items), 256)
