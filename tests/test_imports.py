"""Test file imports against a pure-Python reference. All posts, names and malformed lines are synthetic."""

import csv
import gzip
import json
import random
from datetime import UTC, datetime

import pytest

from postlens import schemas
from postlens.operators.analysers import Chain, load_analysers
from postlens.plans import imports
from postlens.plans.report_dumps import import_report_dump
from postlens.queries.common import (
    DEMO_SECRET,
    flat_message_columns,
    store_summary,
    build_topic_pipeline,
)
from postlens.sinks.quarantine import quarantine_table
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import read_current
from postlens.sources import archives, dumps, exports
from postlens.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    table,
)

ARRIVAL_COLUMNS = ["arrival.file_name", "arrival.record_no"]
POST = json.dumps(
    {
        "id": 1,
        "text": "niet goed",
        "user": {"name": "anna"},
        "lang": "nl",
        "timestamp_ms": "1",
    }
)


def write_export(path, rows, line_terminator="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file, delimiter=";", lineterminator=line_terminator, quoting=csv.QUOTE_ALL
        )
        writer.writerows([exports.HEADERS, *rows])


@pytest.fixture(scope="module")
def inbox(rough_folder, tmp_path_factory):
    """Write the edge-case export rows and archive lines to files and return their directory."""
    folder = tmp_path_factory.mktemp("inbox")
    for table_name, order_column in (
        ("export_rows", "row_no"),
        ("archive_lines", "line_no"),
    ):
        rows = (
            row
            for _, row in plain.enumerate_file_records(
                rough_folder, table_name, order_column
            )
        )
        for file_name, file_rows in plain.group_rows(
            rows, lambda row: row["file_name"]
        ).items():
            if table_name == "export_rows":
                csv_rows = [
                    [row[header.replace(" ", "_")] for header in exports.HEADERS]
                    for row in file_rows
                ]
                write_export(folder / file_name, csv_rows)
            else:
                (folder / file_name).write_bytes(
                    gzip.compress(
                        "".join(f"{row['line']}\n" for row in file_rows).encode()
                    )
                )
    return str(folder)


def test_import_exports(spark, rough_folder, inbox, tmp_path):
    imported_df = imports.import_exports(spark, inbox, str(tmp_path), DEMO_SECRET)
    assert_same_rows(
        imported_df.select(*ARRIVAL_COLUMNS, *flat_message_columns()),
        plain.load_export_messages(rough_folder),
    )


def test_import_archives(spark, rough_folder, inbox, tmp_path):
    imported_df = imports.import_archives(spark, inbox, str(tmp_path), DEMO_SECRET)
    assert_same_rows(
        imported_df.select(*ARRIVAL_COLUMNS, *flat_message_columns()),
        plain.load_archive_messages(rough_folder),
    )


@pytest.mark.parametrize("step", [1, 10])
def test_loads_exports_and_archives_into_store(
    spark, rough_folder, inbox, tmp_path, step
):
    store = MessageStore(spark, str(tmp_path))
    imports.load_into_store(
        store, build_topic_pipeline(spark, rough_folder), inbox, inbox, step=step
    )
    messages = plain.load_export_messages(rough_folder) + plain.load_archive_messages(
        rough_folder
    )
    sampled = [message for message in messages if message["record_no"] % step == 0]
    assert_same_rows(
        store_summary(store),
        plain.summarize_store(plain.analysed(rough_folder, sampled)),
    )


@pytest.mark.parametrize("huge", [False, True])
def test_duplicate_file_names_lose_no_posts_with_both_analysers(
    spark, rough_folder, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    for month, first_id in (("jan", 10), ("feb", 20)):
        (tmp_path / month).mkdir()
        lines = (
            POST.replace('"id": 1', f'"id": {post_id}')
            for post_id in range(first_id, first_id + 5)
        )
        (tmp_path / month / "posts.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    tables = (
        read_table(spark, rough_folder, name)
        for name in ("report_defs", "word_vectors", "sentiment_lexicon")
    )
    pipeline = Chain(DEMO_SECRET, load_analysers(["wordvec", "nlp"], *tables))
    store = MessageStore(spark, str(tmp_path / "store"))
    imports.load_into_store(
        store, pipeline, archive_files=[str(tmp_path / "jan"), str(tmp_path / "feb")]
    )
    assert [len(row["reports"]) for row in collect_rows(store.read())] == [5] * 10
    assert huge or "Exchange" not in get_physical_plan(
        pipeline(read_table(spark, rough_folder, "incoming_messages"))
    )


def test_csv_values_round_trip_with_any_line_terminator(spark, tmp_path):
    fuzzed_values = (
        "".join(random.Random(i).choices('""\x00\x00\r\n;\\ a#', k=1 + i % 7))
        for i in range(1500)
    )
    values = ["x\r\ny", 'a\x00"b', *fuzzed_values]
    line_terminators = {"unix.csv": "\n", "windows.csv": "\r\n", "old.csv": "\r"}
    for name, line_terminator in line_terminators.items():
        write_export(
            tmp_path / name, [[value] * 5 for value in values], line_terminator
        )
    records_df = exports.read_exports(spark, str(tmp_path)).select(
        "file_name", "row_no", "datum", "bericht_tekst"
    )
    expected = [
        (name, i, value, value)
        for name in sorted(line_terminators)
        for i, value in enumerate(values)
    ]
    assert sorted(map(tuple, records_df.collect())) == expected


def test_parses_dates_strictly_in_given_time_zone(spark):
    expected = {
        "2018-01-08 01:00:00": datetime(2018, 1, 8, tzinfo=UTC),
        "01-07-2018 12:00": datetime(2018, 7, 1, 10, tzinfo=UTC),
        "2017-10-29 02:30:00": datetime(2017, 10, 29, 0, 30, tzinfo=UTC),
    } | dict.fromkeys(
        [
            "25-03-2018 02:30",
            "1-7-2018 12:00",
            "2018-01-08 24:00:00",
            "2018-02-30 10:00:00",
            "",
            None,
        ]
    )
    raw_df = create_df(spark, [{"datum": text} for text in expected], "datum string")
    date_format = exports.DateFormat(
        "Europe/Amsterdam", ["yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm"]
    )
    assert (
        dict(
            row.values()
            for row in collect_rows(
                raw_df.select("datum", date_format.read(raw_df.datum))
            )
        )
        == expected
    )


def test_parse_posts_requires_single_json_object_and_keeps_last_duplicate_key(spark):
    lines = [
        f'{POST},"x":{{}}',
        f'1,"fields":{POST}',
        f"{POST}]",
        f"{POST},{POST}",
        f'{POST},"x"] [0',
        f"\t{POST} ",
    ]
    suffixes = [
        '"user":5',
        '"user":{"name":1,"name":null}',
        '"x":{"a":1,"a":1e999}',
        '"x":NaN',
        '"id":1.0',
        '"ID":"x"',
    ]
    lines += [f"{POST[:-1]},{suffix}}}" for suffix in suffixes]
    parsed_df = archives.parse_posts(
        create_df(spark, [{"line": line} for line in lines], "line string")
    )
    assert dict(parsed_df.select("line", "reason").collect()) == {
        line: plain.get_reject_reason(line) for line in lines
    }


def test_message_dump_keeps_last_duplicate_nested_key(spark):
    metadata = '{"url":"0","url":"7","type":"post","message_words":[],"source":"a","source_import":"b"}'
    line = f'{{"_id":"a","message":"","author":"","metadata":{metadata},"reports":[{{"id":1,"id":"r","score":0.5}}]}}'
    lines_df = create_df(spark, [{"line": line}], "line string")
    assert collect_rows(dumps.find_schema_violations(lines_df)) == []
    assert dumps.select_valid_records(dumps.parse_messages(lines_df)).select(
        "metadata.url", "reports.id"
    ).first() == ("7", ["r"])


def test_report_dump_import_upserts_by_name_and_is_idempotent(spark, folder, tmp_path):
    lines = [
        row["line"]
        for row in sorted(
            table(folder, "report_dump_lines"), key=lambda row: row["line_id"]
        )
    ]
    (tmp_path / "dump").mkdir()
    for name, file_lines in (("a.json", lines[:50]), ("b.json", lines[50:])):
        (tmp_path / "dump" / name).write_text(
            "".join(f"{line}\n" for line in file_lines), encoding="utf-8"
        )
    source_path = str(tmp_path / "dump")
    target_path = str(tmp_path / "reports")
    reports = collect_rows(
        import_report_dump(
            spark, source_path, target_path, read_table(spark, folder, "report_defs")
        )
    )
    assert len({row["_id"] for row in reports} - {None}) == len(reports)
    without_generated_ids = [
        row | {"_id": None} if row.pop("fresh_id") else row for row in reports
    ]
    assert_same_rows(without_generated_ids, plain.load_reports_after_dump(folder))

    import_report_dump(spark, source_path, target_path)
    assert_same_rows(read_current(spark, target_path, schemas.REPORT), reports)
    quarantined_lines = {
        row.line
        for row in quarantine_table(spark, target_path, "report_lines").read().collect()
    }
    assert quarantined_lines == {
        line for line in lines if plain.parse_report_definition(line) is None
    }
