"""End-to-end tests for the CLI. The posts and the secret are synthetic."""

import gzip
import json

import pytest

from postlens.cli import SECRET_ENV_VAR, main
from postlens.sinks.store import MessageStore
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path, rough_folder, monkeypatch):
    """Return a CLI runner that expands '~name' to a path in tmp_path and '%name' to a table in rough_folder."""
    monkeypatch.setenv(SECRET_ENV_VAR, "verzonnen")

    def expand_arg(arg):
        return {
            "~": str(tmp_path / arg[1:]),
            "%": f"{rough_folder}/{arg[1:]}.parquet",
        }.get(arg[0], arg)

    return lambda command: main([expand_arg(arg) for arg in command.split()], spark)


def test_ingest_maintain_and_export_store_end_to_end(spark, tmp_path, run, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "feed").mkdir()
    export_csv = (
        "datum;url;type;auteur;bericht tekst\n01/01/2018_00:30;u1;post;anna;Koorts!\n"
    )
    (tmp_path / "in/a.csv").write_text(export_csv)
    post = {
        "id": 2,
        "text": "niet goed",
        "user": {"name": "piet"},
        "lang": "nl",
        "timestamp_ms": "1000",
    }
    (tmp_path / "in/b.gz").write_bytes(gzip.compress(json.dumps(post).encode()))
    status = {
        "id": 3,
        "user": {"name": "anna"},
        "lang": "nl",
        "coordinates": {"coordinates": [5, 52]},
    }
    (tmp_path / "feed/1.json").write_text(json.dumps(status))
    (tmp_path / "mood.json").write_text(
        '{"_id": {"$oid": "abc"}, "name": "Stemming", "enabled": true, "type": "nlp", "mode": "sentiment"}\n\n'
    )
    (tmp_path / "rain.json").write_text(
        '{"name": "Weer", "enabled": true, "parameters": ["regen"]}'
    )
    common_args = "--store ~store --reports ~reports --vectors %word_vectors"

    run("init-reports --reports ~reports --definitions ~mood.json")
    analyser_args = (
        f"{common_args} --lexicon %sentiment_lexicon --analysers nlp wordvec"
    )
    date_args = "--date-formats dd/MM/yyyy_HH:mm --zone Europe/Amsterdam"
    run(
        f"load --exports ~in --archives ~in {analyser_args} {date_args} --retweets marker"
    )
    run(f"follow-live ~feed --format json {common_args}")
    run("compact --store ~store")
    run("superseded ~store/messages")
    assert len(capsys.readouterr().out.split()) == 2
    run("init-reports --reports ~reports --definitions ~rain.json")
    run(f"fill-missing {common_args}")
    run("export-dump --store ~store --to ~dump")
    run("import-dump ~dump --store ~copy")

    stored = collect_rows(
        MessageStore(spark, str(tmp_path / "store")).read().drop("post_day")
    )
    assert {row["metadata"]["url"]: len(row["reports"]) for row in stored} == {
        "u1": 3,
        "2": 3,
        "3": 2,
    }
    assert sorted(
        r["polarity"] for row in stored for r in row["reports"] if r["id"] == "abc"
    ) == [-0.375, 0]
    expected = [
        row | {"reports": sorted(row["reports"], key=lambda result: result["id"])}
        for row in stored
    ]
    assert_same_rows(MessageStore(spark, str(tmp_path / "copy")).read(), expected)
    authors = {row["metadata"]["url"]: row["author"] for row in stored}
    assert authors["3"] == authors["u1"] is not None

    run(
        "search --store ~store --between 2017-12-31T23:30 2018-01-01 --urls 3 2 gone --save ~found"
    )
    search_results_df = spark.read.parquet(str(tmp_path / "found")).select(
        "search", "rank_no", "url"
    )
    assert sorted(map(tuple, search_results_df.collect())) == [
        ("date", 1, "u1"),
        ("url", 1, "2"),
        ("url", 2, "3"),
    ]
    run("query export_store_dump ~no_tables --store ~store --save ~lines")
    assert spark.read.parquet(str(tmp_path / "lines")).count() == 3


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "topic_scores" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_builtin_query_prints_rows(spark, rough_folder, capsys):
    main(["query", "check_reports", rough_folder], spark)
    assert "Word vectoring" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("train ~missing.xml.bz2 --to ~work", "No such file"),
        (
            "load --store ~store --reports %report_defs --analysers age",
            "trained models",
        ),
        ("import-exports ~in --to ~out --zone Europe/Nowhere", "Unknown time zone"),
        ("compact --store ~nothing", "No message store"),
        (
            "load --store ~store --reports %report_defs --analysers",
            "at least one source",
        ),
        (
            "load --store ~store --reports %report_defs --exports ~x",
            "with word vectors",
        ),
    ],
)
def test_invalid_arguments_exit_with_clear_error(run, capsys, line, complaint):
    with pytest.raises(SystemExit, match="1"):
        run(line)
    assert complaint in capsys.readouterr().err


def test_requires_secret_env_var(run, monkeypatch, capsys):
    monkeypatch.delenv(SECRET_ENV_VAR)
    with pytest.raises(SystemExit):
        run("import-exports ~in --to ~out")
    assert SECRET_ENV_VAR in capsys.readouterr().err
