"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from postlens.queries import (
    deliveries,
    deliveries_sql,
    insights,
    insights_sql,
    messages,
    messages_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_MODULES = {
    deliveries: deliveries_sql,
    insights: insights_sql,
    messages: messages_sql,
    store: store_sql,
    streams: streams_sql,
    words: words_sql,
}
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if query.__module__ == query_module.__name__ and hasattr(sql_module, name.upper())
}
# Queries that switch strategy when a table exceeds a size threshold, or that depend on how rows are partitioned.
SIZE_DEPENDENT_QUERIES = """
    analyser_fan_out author_profile_stream backfill_missing_results compact_store hourly_topic_stream
    latest_feed_stream lookup_by_url mention_groups message_upsert message_vectors messages_between rescore_store
    saver_stream_upsert seed_suggestions systematic_sample threshold_evaluation top_posts_for_topic
    vocabulary_coverage wiki_tfidf
""".split()


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = QUERY_SQL_PAIRS[name]
    result_df = query(spark, folder)
    expected = run_sql(folder, sql)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_paths_return_same_rows(spark, rough_folder, as_if_huge, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, rough_folder), run_sql(rough_folder, sql))


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_handles_empty_tables(spark, empty_folder, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, empty_folder), run_sql(empty_folder, sql))
