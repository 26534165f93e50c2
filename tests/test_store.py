"""Tests for the message store and its maintenance jobs: upserts, idempotency, failed writes and skewed keys."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from postlens import schemas
from postlens.operators.merge import with_arrival_from_id
from postlens.operators.search import messages_between
from postlens.plans import maintenance
from postlens.queries.common import build_topic_analyser
from postlens.queries.insights import daily_topic_trend
from postlens.session import BROADCAST_ROWS, cached
from postlens.sinks import versioned
from postlens.sinks.dumps import to_dump_lines
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import VersionedTable, latest_per_key
from postlens.sources.tables import FolderWith, read_table
from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows


def deliveries(spark, *rows):
    messages = [
        {"arrival": arrival, "message": text, "metadata": {"url": url}}
        | {
            "reports": [
                {"id": report_id, "score": score} for report_id, score in results
            ]
        }
        for arrival, url, text, results in rows
    ]
    return create_df(spark, messages, schemas.DELIVERY)


def read_store_contents(store):
    return sorted(
        (
            row["metadata"]["url"],
            row["message"],
            [(result["id"], result["score"]) for result in row["reports"]],
        )
        for row in collect_rows(store.read())
    )


@pytest.fixture
def store(spark, tmp_path):
    return MessageStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stored(spark, rough_folder):
    return read_table(spark, rough_folder, "stored_messages")


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_keeps_first_message_and_accumulates_results(
    spark, store, settings, broadcast_rows
):
    settings(BROADCAST_ROWS.setting, broadcast_rows)
    first_batch = deliveries(
        spark,
        (8, "u1", "tweede", [("r2", 0.1)]),
        (7, "u1", "eerste", [("r1", 0.5)]),
        (9, "u3", "stil", []),
    )
    second_batch = deliveries(
        spark,
        (1, "u1", "derde", [("r1", 0.5), ("r1", 0.7)]),
        (2, "u2", "ander", []),
        (3, None, "los", []),
    )
    expected = [
        ("u1", "eerste", [("r1", 0.5), ("r1", 0.7), ("r2", 0.1)]),
        ("u2", "ander", []),
        ("u3", "stil", []),
    ]
    store.upsert(first_batch)
    store.upsert(second_batch)
    rows_before = collect_rows(store.read())
    assert read_store_contents(store) == expected
    assert len({row["_id"] for row in rows_before}) == 3

    store.upsert(second_batch)
    store.upsert(first_batch)
    store.records.settle()
    assert len(store.records.segments()) == 1
    assert_same_rows(store.read(), rows_before)
    assert [row["message"] for row in collect_rows(store.keyless.read())] == ["los"]


def test_upsert_preserves_existing_ids(spark, store):
    store.upsert(deliveries(spark, (1, "u1", "oud", [])).withColumn("_id", lit("kept")))
    store.upsert(deliveries(spark, (0, "u1", "nieuw", [])))
    assert [row["_id"] for row in collect_rows(store.read())] == ["kept"]


def test_skewed_url_merges_into_one_record_with_all_results(spark, store, as_if_huge):
    skewed_rows = [(i, "stuck", f"copy {i}", [("r1", i / 100)]) for i in range(100)]
    redelivered_rows = [(i, "same", "again", [("r1", 0.5)]) for i in range(100, 200)]
    store.upsert(deliveries(spark, *skewed_rows[:70], *redelivered_rows))
    store.upsert(deliveries(spark, *skewed_rows[50:]))
    assert read_store_contents(store) == [
        ("same", "again", [("r1", 0.5)]),
        ("stuck", "copy 0", [row[3][0] for row in skewed_rows]),
    ]


def test_small_and_large_data_paths_return_same_rows(
    spark, rough_folder, stored, tmp_path, request
):
    def build_and_collect_views(store_name):
        store = MessageStore(spark, str(tmp_path / store_name))
        maintenance.rescore(store, build_topic_analyser(spark, rough_folder), stored)
        store.upsert(queue_df)
        records_df = store.read()
        assert (
            records_df.count()
            == records_df.select("metadata.url").dropna().distinct().count()
        )
        keyless_count = sum(
            df.filter("metadata.url IS NULL").count() for df in (stored, queue_df)
        )
        assert store.keyless.read().count() == keyless_count
        trend_df = daily_topic_trend(
            spark, FolderWith(rough_folder, stored_messages=records_df)
        )
        return [
            collect_rows(view)
            for view in (records_df, trend_df, to_dump_lines(records_df))
        ]

    queue_df = read_table(spark, rough_folder, "save_queue")
    baseline_views = build_and_collect_views("usual")
    request.getfixturevalue("as_if_huge")
    for pair in zip(build_and_collect_views("huge"), baseline_views):
        assert_same_rows(*pair)


def test_earliest_arrival_wins_within_stream_until_another_writer_commits(spark, store):
    store.upsert(
        deliveries(spark, (9, "u1", "laat", []), (9, "u2", "eerst", [])), stream="queue"
    )
    store.upsert(
        deliveries(spark, (-1, "u1", "vroeg", []), (10, "u2", "later", [])),
        stream="queue",
    )
    store.upsert(deliveries(spark, (5, "u3", "geladen", [])))
    store.upsert(deliveries(spark, (1, "u3", "daarna", [])), stream="queue")
    assert [message for _, message, _ in read_store_contents(store)] == [
        "vroeg",
        "eerst",
        "geladen",
    ]


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.upsert(deliveries(spark, (1, "u1", "heel", [])))
    failing_df = store.read().withColumn(
        "message", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.upsert(with_arrival_from_id(failing_df))
    assert read_store_contents(store) == [("u1", "heel", [])]


@pytest.mark.parametrize("slow_job", ["upsert", "compact"])
def test_concurrent_upsert_during_slow_write_is_preserved(
    spark, store, monkeypatch, slow_job
):
    store.upsert(deliveries(spark, (1, "u1", "eerst", [("r1", 0.1)])))
    concurrent_store = MessageStore(spark, store.path)
    original_write = store.records._write

    def write_after_concurrent_upsert(*args):
        concurrent_store.upsert(
            deliveries(
                spark, (1, "u1", "later", [("r2", 0.2)]), (2, "u2", "intussen", [])
            )
        )
        return original_write(*args)

    monkeypatch.setattr(store.records, "_write", write_after_concurrent_upsert)
    expected = [("u1", "eerst", [("r1", 0.1), ("r2", 0.2)]), ("u2", "intussen", [])]
    if slow_job == "upsert":
        store.upsert(deliveries(spark, (1, "u3", "traag", [])))
        expected.append(("u3", "traag", []))
    else:
        maintenance.compact(store)
    assert read_store_contents(store) == expected


def test_incremental_segments_are_compacted_without_deleting_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 3)
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, batch int", latest_per_key("id")
    )
    table.append(spark.range(50_000).withColumn("batch", lit(0)), 0)
    base_segment = table.segments()[0]
    for batch_id in (1, 2, 2, 3, 5, 4):
        table.append(
            spark.range(batch_id, 7).withColumn("batch", lit(batch_id)), batch_id
        )
    assert table.segments()[0] == base_segment and len(table.segments()) == 3
    assert [row.batch for row in table.read().orderBy("id").take(8)] == [
        0,
        1,
        2,
        3,
        3,
        5,
        5,
        0,
    ]
    assert len(list(tmp_path.glob("[!_]*"))) == len(table.segments()) + len(
        table.superseded()
    )
    assert len(list(tmp_path.glob("_versions/[!.]*"))) == 3


def test_compaction_partitions_by_day_and_is_idempotent(store, stored):
    first_run_stats = collect_rows(maintenance.compact(store, stored))
    snapshot_df = store.read()
    rows_before = collect_rows(store.read())
    assert store.keyless.read().count() == stored.filter("metadata.url is null").count()
    assert_same_rows(
        maintenance.compact(store),
        [day_stats | {"merged_away": 0} for day_stats in first_run_stats],
    )
    assert_same_rows(store.read(), rows_before)
    assert_same_rows(snapshot_df, rows_before)
    assert all(
        Path(file).parent.name.startswith("post_day=")
        for file in store.read().inputFiles()
    )
    assert "PartitionFilters: [isnotnull(post_day" in get_physical_plan(
        store.read().filter("post_day = '2018-01-08'")
    )


def test_adjacent_date_ranges_have_no_overlap_or_gap(store, stored):
    maintenance.compact(store, stored)
    range_start = datetime(2018, 1, 2)
    boundary = datetime(2018, 1, 9, 12, tzinfo=UTC)
    range_end = datetime(2018, 1, 20)

    def collect_ids(df, start, end):
        return [row["_id"] for row in messages_between(df, start, end).collect()]

    partitioned_df = store.read()
    assert collect_ids(partitioned_df, range_start, boundary) + collect_ids(
        partitioned_df, boundary, range_end
    ) == collect_ids(partitioned_df.drop("post_day"), range_start, range_end)


def test_cached_batch_writes_same_keyless_rows_without_rescanning_files(
    spark, tmp_path, monkeypatch
):
    duplicate_row = (1, None, "los", [("r2", -0.0), ("r1", 0.5), ("r1", 0.5)])
    batch_df = deliveries(
        spark,
        duplicate_row,
        duplicate_row,
        (2, None, None, []),
        (3, "", "leeg", []),
        (4, "u1", None, []),
    )
    batch_df = batch_df.union(create_df(spark, [{"arrival": 5}], schemas.DELIVERY))
    uncached_store, cached_store = (
        MessageStore(spark, str(tmp_path / name)) for name in ("files", "cache")
    )
    uncached_store.upsert(batch_df, stream="queue")
    original_write = cached_store.keyless._write
    scanned_files = []

    def track_input_files_and_write(df):
        scanned_files.extend(df.inputFiles())
        return original_write(df)

    monkeypatch.setattr(cached_store.keyless, "_write", track_input_files_and_write)
    with cached(batch_df.filter("metadata.url IS NOT NULL")) as keyed_df:
        cached_store.upsert(keyed_df, stream="queue")
    assert not cached_store.keyless.exists()
    with cached(batch_df):
        cached_store.upsert(batch_df, stream="queue")
    assert sorted(
        row["arrival"] for row in collect_rows(cached_store.keyless.read())
    ) == ["1", "2", "5"]
    assert_same_rows(cached_store.keyless.read(), uncached_store.keyless.read())
    assert read_store_contents(cached_store) == read_store_contents(uncached_store)
    assert not scanned_files


@pytest.mark.parametrize(
    ("old", "new", "in_one_pass"), [(0, 2000, True), (2000, 0, False)]
)
def test_store_is_read_in_one_pass_when_most_rows_are_recent(
    spark, store, old, new, in_one_pass
):
    filler_rows = [(i, f"other {i}", None, []) for i in range(10, 2010)]
    store.upsert(
        deliveries(
            spark,
            (1, "u1", "eerst", [("r1", 0.1)]),
            (2, None, "los", []),
            *filler_rows[:old],
        )
    )
    store.upsert(
        deliveries(
            spark,
            (1, "u1", "later", [("r1", 0.2)]),
            (3, None, None, []),
            *filler_rows[:new],
        )
    )
    merged_row = ("u1", "eerst", [("r1", 0.1), ("r1", 0.2)])
    assert read_store_contents(store) == sorted(
        [merged_row, *(row[1:] for row in filler_rows)]
    )
    assert (get_physical_plan(store.read()).count("FileScan") == 2) == in_one_pass


@pytest.mark.parametrize("job", [maintenance.rescore, maintenance.fill_missing])
def test_rescoring_is_append_only_and_idempotent(
    spark, rough_folder, store, stored, job
):
    analyser = build_topic_analyser(spark, rough_folder)
    store.upsert(with_arrival_from_id(stored))
    original_by_id = {row["_id"]: row for row in collect_rows(store.read())}
    added_count = sum(
        change.get("added", True) for change in collect_rows(job(store, analyser))
    )
    appended_df = store.records.read_segments(store.records.segments()[1:])
    assert appended_df.selectExpr("sum(size(reports))", "count(message)").first() == (
        added_count,
        0,
    )

    first_run_rows = collect_rows(store.read())
    assert_same_rows(
        [
            row | {"reports": original_by_id[row["_id"]]["reports"]}
            for row in first_run_rows
        ],
        original_by_id.values(),
    )
    assert all(
        {*map(repr, original_by_id[row["_id"]]["reports"])}
        <= {*map(repr, row["reports"])}
        for row in first_run_rows
    )
    assert all(
        {"r1", "r2", "r3"} <= {result["id"] for result in row["reports"]}
        for row in first_run_rows
    )
    assert not any(
        change.get("added", True) for change in collect_rows(job(store, analyser))
    )
    assert_same_rows(store.read(), first_run_rows)


def inject_concurrent_write(store, monkeypatch, concurrent_store):
    """Patch `store` so that `concurrent_store` upserts a large batch and calls `settle()` as each write starts."""
    original_write = store.records._write

    def write_after_concurrent_upsert(*args):
        concurrent_store.upsert(
            deliveries(
                store.spark, *((i, f"new {i}", "intussen", []) for i in range(50))
            )
        )
        concurrent_store.records.settle()
        return original_write(*args)

    monkeypatch.setattr(store.records, "_write", write_after_concurrent_upsert)


def test_rescore_succeeds_despite_concurrent_load_and_segment_merge(
    spark, rough_folder, store, monkeypatch
):
    store.upsert(deliveries(spark, (1, "u1", "eerst", [])))
    maintenance.compact(store)
    inject_concurrent_write(store, monkeypatch, MessageStore(spark, store.path))
    maintenance.rescore(store, build_topic_analyser(spark, rough_folder))
    assert read_store_contents(store)[50:] == [
        ("u1", "eerst", [("r1", 0), ("r2", 0), ("r3", 0)])
    ]


def test_compaction_conflict_raises_without_data_loss(spark, store, monkeypatch):
    store.upsert(deliveries(spark, (1, "u1", "eerst", [])))
    maintenance.compact(store)
    inject_concurrent_write(store, monkeypatch, MessageStore(spark, store.path))
    with pytest.raises(RuntimeError, match="run this one again"):
        maintenance.compact(store)
    assert len(read_store_contents(store)) == 51


def test_compaction_that_produces_duplicates_is_not_committed(
    spark, store, monkeypatch
):
    store.upsert(deliveries(spark, (1, "u1", "heel", [])))
    segments_before = store.records.segments()
    original_write = store.records._write
    monkeypatch.setattr(
        store.records, "_write", lambda df, *args: original_write(df.union(df), *args)
    )
    with pytest.raises(RuntimeError, match="hold one twice"):
        maintenance.compact(store)
    assert store.records.segments() == segments_before


def test_initialize_reports_is_idempotent_and_applies_updates(spark, tmp_path):
    custom_report = {"name": "Weer", "enabled": True, "parameters": ["regen"]}
    first_run_rows = collect_rows(
        maintenance.initialize_reports(spark, str(tmp_path), [custom_report])
    )
    assert len({row["_id"] for row in first_run_rows} - {None}) == 2
    assert_same_rows(
        maintenance.initialize_reports(spark, str(tmp_path), [custom_report]),
        first_run_rows,
    )
    updated_df = maintenance.initialize_reports(
        spark, str(tmp_path), [{"name": "Weer", "enabled": False}]
    )
    assert_same_rows(
        updated_df, [row | {"enabled": row["name"] != "Weer"} for row in first_run_rows]
    )


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        ({"enabled": True}, "needs a name"),
        ({"name": "Weer", "enabeld": True}, "cannot have enabeld"),
        ({"name": "Weer", "enabled": "no"}, "cannot have enabled = 'no'"),
    ],
)
def test_rejects_invalid_report_definition(spark, tmp_path, definition, complaint):
    with pytest.raises(ValueError, match=complaint):
        maintenance.initialize_reports(spark, str(tmp_path), [definition])
