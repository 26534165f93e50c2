"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and mid-batch failures."""

import gzip
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlens.plans.imports import rejected_lines_table
from postlens.queries import store_sql, streams, streams_sql
from postlens.queries.common import (
    DEMO_SECRET,
    flat_message_columns,
    store_summary,
    build_topic_analyser,
    build_topic_pipeline,
)
from postlens.session import BROADCAST_ROWS
from postlens.sinks import versioned
from postlens.sinks.store import MessageStore
from postlens.sources.tables import TABLES, read_stream, read_table
from postlens.streaming import imports, monitors, saver
from tests import brute_force as plain
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
)


class StreamInputFolder:
    """A streaming source directory that receives a table as one file per micro-batch. The third batch is empty."""

    def __init__(self, spark, path, folder, name, sort_column="arrival"):
        rows = sorted(table(folder, name), key=lambda row: row[sort_column])
        self.pieces = [rows[:70], rows[70:130], [], rows[130:]]
        self.path = path / "inbox"
        self.schema = TABLES[name]
        self.delivered = 0
        self.path.mkdir()
        self.stream = read_stream(spark, str(self.path), self.schema, files_per_batch=1)

    def deliver(self, num_batches):
        for i in range(self.delivered, self.delivered + num_batches):
            pq.write_table(
                create_arrow_table(self.pieces[i][::-1], self.schema),
                self.path / f"{i}.parquet",
            )
            os.utime(self.path / f"{i}.parquet", (i + 1, i + 1))
        self.delivered += num_batches


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that fails a job after its first commit to each table and restarts it until it completes."""
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 2)
    original_commit = versioned.VersionedTable._commit
    failed_paths = set()

    def commit_and_fail_once(self, segment):
        original_commit(self, segment)
        if self.path not in failed_paths:
            failed_paths.add(self.path)
            raise OSError("stopped on purpose")

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(versioned.VersionedTable, "_commit", commit_and_fail_once)
            while True:
                try:
                    job()
                    break
                except StreamingQueryException as error:
                    assert "stopped on purpose" in str(error)
        assert failed_paths

    return run_with_restarts


def run_in_three_phases(source, job, with_stops):
    source.deliver(1)
    job()
    source.deliver(1)
    with_stops(job)
    source.deliver(2)
    job()


def make_delivery(arrival, url, author=None, **scores):
    reports = [{"id": report_id, "score": score} for report_id, score in scores.items()]
    return {
        "arrival": arrival,
        "author": author,
        "metadata": {"url": url},
        "reports": reports or None,
    }


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.AnalysisPairing, "ANALYSIS_PAIRING_STREAM"),
        (monitors.AuthorProfiles, "AUTHOR_PROFILE_STREAM"),
        (monitors.TopPosts, "TOP_MESSAGES_STREAM"),
        (monitors.LatestFeed, "LATEST_FEED_STREAM"),
    ],
)
def test_delivery_monitors_match_reference_sql(
    spark, rough_folder, tmp_path, with_stops, monitor, statement
):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "save_queue")
    output_dir = str(tmp_path / "out")
    run_in_three_phases(
        source, lambda: monitor(spark, output_dir).drain(source.stream), with_stops
    )
    assert_same_rows(
        monitor(spark, output_dir).read(),
        run_sql(rough_folder, getattr(streams_sql, statement)),
    )


def test_author_profiles_handle_score_updates_and_edge_cases(
    spark, rough_folder, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "save_queue")
    # The authors and posts are synthetic.
    source.pieces = [
        [
            make_delivery(1, "revised", "an", r1=0.1, r2=0.5),
            make_delivery(2, "nameless", None, r1=0.9),
            make_delivery(3, "nameless", "an", r1=0.9),
            make_delivery(4, "scored later", "bo"),
            make_delivery(5, None, "an", r1=0.9),
            make_delivery(6, "", "", r1=-0.5, r2=math.nan),
        ],
        [
            make_delivery(7, "revised", "bo", r1=0.3, r2=0.2),
            make_delivery(8, "scored later", "an", r1=0.4, r2=math.inf),
        ]
        * 2,
        [
            make_delivery(9, "revised", r1=0.3),
            make_delivery(10, "revised", r1=0.35),
            make_delivery(11, "revised", r1=0.6),
        ],
        [
            make_delivery(0, "revised", "bo", r2=0.7),
            make_delivery(12, "nameless", "bo", r2=0.9),
            make_delivery(13, "u", "an", r1=0.2),
        ],
    ]
    source.deliver(4)
    profiles_df = monitors.AuthorProfiles(spark, str(tmp_path / "out")).drain(
        source.stream
    )
    expected = [
        ("an", "r1", 2, 1, 0.4, 0.6),
        ("an", "r2", 1, 1, 0.7, 0.7),
        ("bo", "r1", 1, 1, 0.4, 0.4),
        ("", "r1", 1, 0, -0.5, -0.5),
    ]
    assert_same_rows(
        profiles_df, [dict(zip(profiles_df.columns, row)) for row in expected]
    )


def test_author_profiles_use_native_aggregation_and_bound_state_for_skewed_url(
    spark, rough_folder, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "save_queue")
    source.pieces = [
        [make_delivery(i, "stuck", f"author {i}", r1=i / 4000) for i in range(2001)]
    ]
    source.deliver(1)
    job = monitors.AuthorProfiles(spark, str(tmp_path / "out"))
    query = job.start(source.stream)
    query.awaitTermination()
    assert job.read().collect() == [("author 0", "r1", 1, 1, 0.5, 0.5)]
    assert [state.operatorName for state in query.recentProgress[0].stateOperators] == [
        "stateStoreSave"
    ]
    state = spark.read.format("statestore").load(f"{job.folder}/checkpoint").toArrow()
    assert state.num_rows == 1 and state.nbytes < 1000


def test_hourly_topics_match_reference_sql(spark, rough_folder, tmp_path, with_stops):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "incoming_messages")
    job = monitors.HourlyTopicsJob(
        spark, str(tmp_path / "out"), build_topic_analyser(spark, rough_folder)
    )
    run_in_three_phases(source, lambda: job.drain(source.stream), with_stops)
    assert_same_rows(job.read(), run_sql(rough_folder, streams_sql.HOURLY_TOPIC_STREAM))


def test_delivery_stream_updates_store_feed_and_write_log(
    spark, rough_folder, tmp_path, with_stops
):
    def run_stream():
        saver.start_delivery_stream(
            source.stream, store, existing_df, batch_size=40, logged=True
        ).awaitTermination()

    source = StreamInputFolder(spark, tmp_path, rough_folder, "save_queue")
    store = MessageStore(spark, str(tmp_path / "store"))
    existing_df = read_table(spark, rough_folder, "stored_messages")
    run_in_three_phases(source, run_stream, with_stops)
    assert_same_rows(
        store_summary(store), run_sql(rough_folder, store_sql.MESSAGE_UPSERT)
    )
    assert_same_rows(
        saver.read_write_log(store), plain.compute_write_log(rough_folder, 40)
    )
    arrivals = [row["arrival"] for batch in source.pieces for row in batch]
    feed_df = saver.UpsertJob(store, "deliveries").latest.read().orderBy("batch_no")
    assert [row["arrival"] for row in collect_rows(feed_df)] == [
        *arrivals[39::40],
        arrivals[-1],
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_write_log_classifies_edge_case_deliveries_against_all_segments(
    spark, tmp_path, settings, broadcast_rows
):
    settings(BROADCAST_ROWS.setting, broadcast_rows)
    store = MessageStore(spark, str(tmp_path))
    schema = TABLES["save_queue"]
    store.upsert(
        create_df(
            spark,
            [
                make_delivery(1, "u1", r1=0.0),
                make_delivery(2, None, r1=0.1),
                make_delivery(3, ""),
            ],
            schema,
        )
    )
    store.upsert(
        create_df(
            spark,
            [
                make_delivery(1, "u1", r1=0.0, r2=math.nan),
                make_delivery(2, "u2", r1=0.1),
            ],
            schema,
        )
    )
    batch = [
        make_delivery(1, "u1", r1=-0.0, r2=math.nan),
        make_delivery(2, "") | {"reports": [None]},
        make_delivery(3, None, r1=0.1),
        {"arrival": 4},
        *[make_delivery(5, "u1", r1=None), make_delivery(6, "u3", r1=0.1, r2=0.2)] * 2,
    ]
    job = saver.LoggingUpsertJob(store, "deliveries", batch_size=5)
    job.process(create_df(spark, batch, schema), 0)
    assert sorted(job.log().collect()) == [
        (0, 5, 5, 2, 0, 1, 2, 1, 3),
        (1, 6, 3, 0, 1, 0, 2, 2, 4),
    ]


def test_write_log_scans_each_segment_once_with_column_pruning(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path))
    batch_df = create_df(spark, [make_delivery(1, "u1", r1=0.1)], TABLES["save_queue"])
    store.upsert(
        create_df(
            spark,
            [make_delivery(i, f"u{i}") for i in range(2000)],
            TABLES["save_queue"],
        )
    )
    store.upsert(batch_df)
    plan = get_physical_plan(
        saver.LoggingUpsertJob(store, "deliveries")._outcomes(batch_df, 1)
    )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "metadata#" in line
    ]
    assert len(scans) == 2
    assert all(
        "ReadSchema: struct<metadata:struct<url:string>,reports:" in scan
        for scan in scans
    )


def test_stream_upsert_uses_arrival_order_not_file_order(spark, rough_folder, tmp_path):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "save_queue")
    source.pieces.reverse()
    source.deliver(4)
    result_df = streams.saver_stream_upsert(spark, rough_folder, source.stream)
    assert_same_rows(result_df, run_sql(rough_folder, store_sql.MESSAGE_UPSERT))


def test_queue_stream_end_to_end(spark, rough_folder, tmp_path, with_stops):
    source = StreamInputFolder(spark, tmp_path, rough_folder, "incoming_messages")
    store = MessageStore(spark, str(tmp_path / "store"))
    pipeline = build_topic_pipeline(spark, rough_folder)
    run_in_three_phases(
        source,
        lambda: saver.start_queue_stream(
            source.stream, store, pipeline
        ).awaitTermination(),
        with_stops,
    )
    analysed_rows = list(
        plain.analysed(rough_folder, plain.load_ingested_messages(rough_folder))
    )
    assert_same_rows(store_summary(store), plain.summarize_store(analysed_rows))
    expected_keyless = [
        {"author": row["author"], "message": row["message"]}
        for row in analysed_rows
        if row["url"] is None
    ]
    assert_same_rows(store.keyless.read().select("author", "message"), expected_keyless)


def test_live_stream_end_to_end(spark, rough_folder, tmp_path, with_stops):
    source = StreamInputFolder(
        spark, tmp_path, rough_folder, "live_statuses", "received_at"
    )
    store = MessageStore(spark, str(tmp_path / "store"))
    pipeline = build_topic_pipeline(spark, rough_folder)
    run_in_three_phases(
        source,
        lambda: saver.start_live_stream(
            source.stream, store, pipeline
        ).awaitTermination(),
        with_stops,
    )
    expected = plain.summarize_store(
        plain.analysed(rough_folder, plain.load_live_messages(rough_folder))
    )
    assert_same_rows(store_summary(store), expected)


def test_live_import_resumes_without_losing_or_duplicating_rows(
    spark, rough_folder, tmp_path
):
    source = StreamInputFolder(
        spark, tmp_path, rough_folder, "live_statuses", "received_at"
    )
    output_dir = str(tmp_path / "out")
    for num_batches in (1, 0, 3):
        source.deliver(num_batches)
        imports.start_live_import(
            source.stream, output_dir, DEMO_SECRET
        ).awaitTermination()
    imported_df = imports.read_live_import(spark, output_dir)
    assert_same_rows(
        imported_df.select("arrival.received_at", *flat_message_columns()),
        plain.load_live_messages(rough_folder),
    )
    assert collect_rows(imported_df.select("reports").distinct()) == [{"reports": []}]


def test_archive_watcher_ingests_each_file_once_regardless_of_age(
    spark, rough_folder, tmp_path, with_stops
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines_by_file = plain.group_rows(
        plain.enumerate_file_records(rough_folder, "archive_lines", "line_no"),
        lambda entry: entry[1]["file_name"],
    )
    watcher = imports.ArchiveWatcher(spark, str(tmp_path / "out"), DEMO_SECRET)

    def run_watcher():
        watcher.watch(str(input_dir)).awaitTermination()

    for age, name in enumerate(sorted(lines_by_file, reverse=True)):
        (input_dir / name).write_bytes(
            gzip.compress(
                "\n".join(row["line"] for _, row in lines_by_file[name]).encode()
                + b"\n"
            )
        )
        os.utime(input_dir / name, (0, 10**9 - age * 10**8))
        with_stops(run_watcher) if age == 2 else run_watcher()

    expected_messages = plain.load_archive_messages(rough_folder)
    assert_same_rows(
        watcher.messages.read()
        .select("arrival.*", *flat_message_columns())
        .drop("folder"),
        expected_messages,
    )
    assert_same_rows(watcher.read(), plain.compute_daily_totals(expected_messages))
    expected_rejects = [
        {
            "file_name": row["file_name"],
            "line_no": line_no,
            "line": row["line"],
            "reason": reason,
        }
        for line_no, row in plain.enumerate_file_records(
            rough_folder, "archive_lines", "line_no"
        )
        if ".gz" in row["file_name"]
        and (reason := plain.get_reject_reason(row["line"]))
    ]
    assert_same_rows(
        rejected_lines_table(spark, watcher.folder).read(), expected_rejects
    )
