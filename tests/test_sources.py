"""Tests for file-based sources. All posts, names and malformed lines are synthetic."""

import bz2
import gzip
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from postlens.learning.embeddings import Training
from postlens.plans import imports, training
from postlens.queries.common import DEMO_SECRET, build_topic_pipeline
from postlens.sinks.dumps import write_dump
from postlens.sinks.quarantine import quarantine_table
from postlens.sinks.store import MessageStore
from postlens.sources import archives, dumps, exports, files, wiki
from postlens.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows

HEADER = "datum;url;type;auteur;bericht tekst\n"


def post_line(post_id):
    return json.dumps(
        {
            "id": post_id,
            "text": "@bart ziek",
            "user": {"name": "anna"},
            "lang": "nl",
            "timestamp_ms": "1",
        }
    )


def write_archive(path, lines):
    path.write_bytes(gzip.compress("\n".join(lines).encode()))


def write_wiki_dump(path, texts):
    pages = "".join(
        f"  <page>\n<title>T{page_id}</title><ns>0</ns><id>{page_id}</id>{'<redirect />' if page_id == 0 else ''}\n"
        "<revision><id>9</id><contributor><id>8</id></contributor>"
        f'<text xml:space="preserve">{text}</text></revision>\n  </page>\n'
        for page_id, text in enumerate(texts)
    )
    document = f'<mediawiki xmlns="http://example.com/export"><siteinfo></siteinfo>\n{pages}</mediawiki>'
    path.write_bytes(bz2.compress(document.encode(), compresslevel=1))
    return str(path)


def test_find_files_filters_directories_by_name_but_not_explicit_paths(spark, tmp_path):
    (tmp_path / "old.csv").mkdir()
    for name in ("a.csv", "b.csv.bak", "c.CSV", ".d.csv", "old.csv/e.csv"):
        (tmp_path / name).write_text(HEADER)

    def find_file_names(source):
        return [
            file.path.split("/")[-1] for file in files.find_files(spark, source, ".csv")
        ]

    assert find_file_names(str(tmp_path)) == [".d.csv", "a.csv", "b.csv.bak"]
    assert find_file_names([str(tmp_path / "c.CSV")]) == ["c.CSV"]
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        find_file_names([str(tmp_path / "gone.csv")])


def test_each_export_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER + '1-7-2018 12:00;u1;post;anna;" a;""b""\n\\"\n'
    )
    reordered_csv = "bericht tekst;nr.;auteur;type;url;datum;URL;\r\nhoi;1;;comment;u2;nooit;anders;\r\n"
    (tmp_path / "b.csv").write_bytes(reordered_csv.encode("utf-8-sig"))
    (tmp_path / "header only.csv").write_text(HEADER)
    (tmp_path / "empty.csv").touch()
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER};u3;;;ingepakt".encode())
    )
    records_df = exports.read_exports(spark, str(tmp_path))
    messages_df = exports.exports_to_messages(
        records_df, exports.DateFormat("Europe/Amsterdam", ["d-M-yyyy HH:mm"])
    )
    assert collect_rows(
        messages_df.orderBy("arrival").select(
            "message", "author", "metadata.url", "metadata.date"
        )
    ) == [
        {
            "message": ' a;"b"\n\\',
            "author": "anna",
            "url": "u1",
            "date": datetime(2018, 7, 1, 10, tzinfo=UTC),
        },
        {"message": "hoi", "author": None, "url": "u2", "date": None},
        {"message": "ingepakt", "author": None, "url": "u3", "date": None},
    ]


def test_missing_required_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("datum;url;type;auteur\n")
    with pytest.raises(ValueError, match="a.csv lacks: bericht tekst"):
        exports.read_exports(spark, str(tmp_path))


def test_line_numbers_reset_per_file_and_survive_repartitioning(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(files, "_SMALLEST_SHARE", 1)
    line_counts = {"large.gz": 2500, "small.gz": 25, "small.gz.1": 11}
    for name, line_count in line_counts.items():
        write_archive(tmp_path / name, map(str, range(line_count)))
    lines_df = archives.read_archives(spark, str(tmp_path), step=10)
    sampled = [
        (name, line_no)
        for name, line_count in line_counts.items()
        for line_no in range(0, line_count, 10)
    ]
    expected = [
        {"file_name": name, "line_no": line_no, "line": str(line_no)}
        for name, line_no in sampled
    ]
    assert_same_rows(lines_df.select("file_name", "line_no", "line"), expected)
    assert (
        lines_df.filter("file_name = 'large.gz'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_import_is_idempotent_and_matches_staged_import(spark, rough_folder, tmp_path):
    write_archive(
        tmp_path / "a.gz", [post_line(1), "{kapot", post_line(2), post_line(1)]
    )
    pipeline = build_topic_pipeline(spark, rough_folder)
    archive_paths = [str(tmp_path / "a.gz")]
    store, staged_store = (
        MessageStore(spark, str(tmp_path / name)) for name in ("store", "stepwise")
    )
    imports.load_into_store(store, pipeline, archive_files=archive_paths)
    first_run_rows = collect_rows(store.read())
    assert (
        len(first_run_rows) == 2
        and "anna" not in str(first_run_rows)
        and "bart" not in str(first_run_rows)
    )

    imports.load_into_store(store, pipeline, archive_files=archive_paths)
    assert_same_rows(store.read(), first_run_rows)
    assert len(store.records.segments()) == 1
    assert imports.rejected_lines_table(spark, store.path).read().collect() == [
        ("a.gz", 1, "{kapot", "malformed")
    ]

    imports.import_archives(spark, archive_paths, str(tmp_path / "import"), DEMO_SECRET)
    imports.store_imported(str(tmp_path / "import"), staged_store, pipeline)
    assert_same_rows(staged_store.read(), first_run_rows)


def test_dump_round_trip_preserves_rows_and_quarantines_null_urls(
    spark, sample_folder, tmp_path
):
    stored_df = read_table(spark, sample_folder, "stored_messages")
    write_dump(stored_df, str(tmp_path / "dump"))
    loaded_df = imports.import_dump(spark, str(tmp_path / "dump"), str(tmp_path))
    assert_same_rows(loaded_df, stored_df.filter("metadata.url is not null"))
    quarantined_df = quarantine_table(spark, str(tmp_path), "dump_lines").read()
    assert [row.reason for row in quarantined_df.collect()] == ["metadata.url"] * (
        stored_df.count() - loaded_df.count()
    )


def test_reads_dumps_with_hidden_file_names(spark, tmp_path):
    (tmp_path / "_dump.json").write_text("{}")
    assert dumps.read_dump(spark, str(tmp_path / "_dump.json")).count() == 1
    assert (
        wiki.read_pages(
            spark, write_wiki_dump(tmp_path / ".pages.xml.bz2", ["tekst"])
        ).count()
        == 1
    )


@pytest.mark.parametrize("hadoop_only", [False, True])
def test_renamed_archives_are_copied_with_pyarrow_unless_hadoop_is_required(
    spark, tmp_path, hadoop_only
):
    names = ["posts.gz.1", "_more 100%.gz"]
    for name in names:
        (tmp_path / name).write_bytes(gzip.compress(name.encode()))
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.inbox{hadoop_only:d}.link./new", tmp_path.as_uri()
    )
    source_files = files.find_files(
        spark, "viewfs://inbox1/new" if hadoop_only else str(tmp_path)
    )
    copies = [
        Path(file.path.removeprefix("file:"))
        for file in files.ensure_readable(spark, source_files, ".gz")
    ]
    assert sorted(
        gzip.decompress(copy.read_bytes()).decode() for copy in copies
    ) == sorted(names)
    # Hadoop writes a .crc checksum file next to each output file; PyArrow does not.
    assert [copy.with_name(f".{copy.name}.crc").exists() for copy in copies] == [
        hadoop_only
    ] * 2


def test_compressed_wiki_dump_is_split_across_partitions(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 50_000)
    texts = [" " + random.Random(seed).randbytes(500).hex() for seed in range(600)]
    dump_path = write_wiki_dump(
        tmp_path / "pages.xml.bz2", [f"{text} &lt;b&gt;" for text in texts]
    )
    pages_df = wiki.read_pages(spark, dump_path)
    expected = [
        {
            "id": i,
            "title": f"T{i}",
            "ns": 0,
            "redirect": None if i else "",
            "revision": {"text": f"{text} <b>"},
        }
        for i, text in enumerate(texts)
    ]
    assert_same_rows(pages_df, expected)
    assert pages_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_training_raises_when_dump_is_missing(spark, tmp_path):
    for invalid_path in (tmp_path / "pages.xml.bz2", tmp_path):
        with pytest.raises(FileNotFoundError, match=invalid_path.name):
            training.train_model_from_dump(
                spark, str(invalid_path), str(tmp_path / "work")
            )


@pytest.mark.parametrize("method", ["pmi", "skip-gram"])
def test_restart_reuses_corpus_and_produces_loadable_model(spark, tmp_path, method):
    dump_path = write_wiki_dump(
        tmp_path / "pages.xml.bz2", ["ziek griep regen " * 20] * 3
    )
    work_dir = str(tmp_path / "work")
    training.WikiCorpus(wiki.read_pages(spark, dump_path), work_dir).dictionary()
    write_wiki_dump(tmp_path / "pages.xml.bz2", ["anders " * 60] * 3)
    training.train_model_from_dump(
        spark, dump_path, work_dir, Training(dimension=8, method=method)
    )
    model = training.load_model(spark, f"{work_dir}/model")
    assert (model.size, model.dimension, list(model.lookup(["ziek", "anders"]))) == (
        3,
        8,
        ["ziek"],
    )
