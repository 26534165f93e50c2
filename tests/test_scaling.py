"""Test data skew handling, physical plan efficiency, and convergence of iterative jobs on pathological graphs."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, collect_set, desc, expr, spark_partition_id

from postlens.analytics.graphs import connected_components, page_rank
from postlens.operators.joins import lookup_join
from postlens.operators.ordering import (
    number_rows,
    number_rows_per_group,
    top_per_group,
)
from postlens.queries import deliveries, insights, messages, words
from postlens.queries.common import store_summary, build_topic_pipeline
from postlens.session import BROADCAST_ROWS, TASK_ROWS, get_shared_folder
from postlens.sinks.store import MessageStore
from postlens.sources.tables import read_table
from tests import rough_tables
from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark, settings):
    """Set 16 shuffle partitions and return a DataFrame in which half the keys are 0 and some are null."""
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(0, 8000, numPartitions=32).withColumn(
        "key", expr("nullif(id % 2 * id % 1000, 1)")
    )


def get_largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(
    spark, skewed, settings, how
):
    settings(BROADCAST_ROWS.setting, 10)
    settings(TASK_ROWS.setting, 100)
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_largest_task_share(joined_df) < 0.2


def test_row_numbering_spreads_skewed_group_across_partitions(skewed):
    numbered_df = number_rows_per_group(skewed.dropna(), ["key"], ["id"], "no")
    assert get_largest_task_share(numbered_df) < 0.2
    assert all(
        row["no"] == row["id"] // (1000 if row["key"] else 2)
        for row in collect_rows(numbered_df)
    )


def test_top_per_group_handles_skewed_group(skewed):
    top_df = (
        top_per_group(skewed, "key", [desc("id")], 2)
        .filter("key = 0")
        .select("rank_no", "id")
    )
    assert sorted(map(tuple, top_df.collect())) == [(1, 7998), (2, 7996)]


def test_task_retries_after_partial_failure_do_not_change_results(
    spark, rough_folder, tmp_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 20)

    def fail_once(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    baseline_df = read_table(spark, rough_folder, "save_queue").repartition(2)
    flaky_df = baseline_df.mapInArrow(fail_once, baseline_df.schema)
    stores = [MessageStore(spark, str(tmp_path / name)) for name in ("sound", "flaky")]
    for store, df in zip(stores, (baseline_df, flaky_df)):
        store.upsert(df)
    assert_same_rows(*map(store_summary, stores))
    assert_same_rows(*(store.keyless.read().select("arrival") for store in stores))
    assert_same_rows(
        *(
            number_rows(df.select("arrival"), ["arrival"], "no")
            for df in (baseline_df, flaky_df)
        )
    )


def test_topic_pipeline_has_no_shuffle_and_one_arrow_udf_pass(spark, sample_folder):
    plan = get_physical_plan(
        build_topic_pipeline(spark, sample_folder)(
            read_table(spark, sample_folder, "incoming_messages")
        )
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_topic_scores_use_one_arrow_udf_pass(spark, sample_folder):
    assert (
        get_physical_plan(messages.topic_scores(spark, sample_folder)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_only_rejected_archive_lines_are_reparsed(spark, sample_folder):
    plan = get_physical_plan(deliveries.archive_locale_mix(spark, sample_folder))
    assert (plan.count("parseJson"), plan.count("ArrowEvalPython")) == (2, 1)


@pytest.mark.parametrize(
    "query",
    [
        insights.daily_topic_trend,
        insights.author_topic_episodes,
        insights.report_coverage,
    ],
)
def test_score_reports_prune_text_columns(spark, sample_folder, settings, query):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(query(spark, sample_folder)))
    )
    assert (
        "score" in read_schemas
        and "message" not in read_schemas
        and "words" not in read_schemas
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (messages.topic_scores, "scored_words"),
        (messages.translated_sentiment, "english"),
        (words.wiki_corpus, "words"),
    ],
)
def test_long_text_is_not_truncated(spark, tmp_path, query, column):
    text = "niet ziek <!-- {{ [[ " * 50_000
    tables = rough_tables.build_tables() | {
        "incoming_messages": [
            {"arrival": 1, "message": text, "metadata": {"lang": "nl"}}
        ],
        "wiki_pages": [{"id": 1, "title": "Lang", "ns": 0, "revision": {"text": text}}],
    }
    result_df = query(spark, rough_tables.write(tmp_path, tables))
    assert {
        len(row[column].split())
        for row in collect_rows(result_df.dropna(subset=column))
    } == {100_000}


def create_edges_df(spark, edges):
    rows = [
        {"source": str(source), "target": str(target), "weight": 1}
        for source, target in edges
    ]
    return create_df(spark, rows, "source string, target string, weight bigint")


@pytest.mark.parametrize("task_rows", [0, 10_000])
def test_connected_components_on_long_chain_and_star(spark, settings, task_rows):
    settings(TASK_ROWS.setting, task_rows)
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, node) for node in range(1001, 1300)]
    components_df = (
        connected_components(create_edges_df(spark, chain + star))
        .groupBy("component")
        .agg(collect_set("node"))
    )
    assert sorted(sorted(map(int, row[1])) for row in components_df.collect()) == [
        [*range(501)],
        [*range(1000, 1300)],
    ]


def test_page_rank_converges_on_hub_linked_to_long_chain(spark):
    edges = [(node, node + 1) for node in range(30)] + [
        (node, 0) for node in range(31, 100)
    ]
    transition_matrix = np.zeros((100, 100))
    for source, target in edges:
        transition_matrix[target, source] = 0.85
    exact_ranks = np.linalg.solve(np.eye(100) - transition_matrix, np.ones(100))
    ranks = {
        int(row["node"]): row["rank"]
        for row in collect_rows(page_rank(create_edges_df(spark, edges)))
    }
    assert [ranks[node] for node in range(100)] == pytest.approx(
        exact_ranks / exact_ranks.sum(), rel=0.01
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
