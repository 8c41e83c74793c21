"""Test corpus query results against reference SQL and check their physical plans."""

import re
import zlib

import duckdb
import pytest

from scanlane.llm import queries, sql
from scanlane.queries.dataset import get_input_path
from tests.support import assert_same_rows, read_rows, collect_sorted_rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
    queries.rendered_chats: sql.RENDERED_CHATS,
    queries.deduplicated_passages: sql.DEDUPLICATED_PASSAGES,
    queries.benchmark_hits: sql.BENCHMARK_HITS,
    queries.embedding_codes: sql.EMBEDDING_CODES,
}


def run_reference_sql(query, data_dir):
    connection = duckdb.connect()
    for table in (
        "documents",
        "pages",
        "conversations",
        "benchmark",
        "labels",
        "embeddings",
    ):
        connection.read_parquet(get_input_path(data_dir, table)).create_view(table)
    return connection.sql(SQL_BY_QUERY[query]).to_arrow_table()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))


def test_document_shards_include_text_size_and_checksum(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    result = collect_sorted_rows(
        queries.document_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
    )
    assert result == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.quality_verdicts,
        queries.rendered_chats,
        queries.deduplicated_lines,
    ],
)
def test_query_plan_has_no_python_udf_or_cross_join(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
