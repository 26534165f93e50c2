"""Compare deterministic queries against brute-force Python where SQL cannot express them (mostly pseudonyms or strict JSON)."""

import json
from collections import Counter
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
import regex

from postlens.learning import seeds as growth
from postlens.plans.purge import purge_deleted
from postlens.queries import (
    deliveries,
    insights,
    messages,
    messages_sql,
    store,
    streams,
    words,
)
from postlens.session import MODEL_BYTES
from postlens.sinks.versioned import read_current
from tests import brute_force as plain
from tests import rough_tables
from tests.helpers import assert_same_rows, collect_rows, run_sql, table


def test_ingest_messages(spark, folder):
    columns = ("arrival", "url", "author", "message")
    expected = [
        {name: row[name] for name in columns}
        for row in plain.load_ingested_messages(folder)
    ]
    assert_same_rows(messages.ingest_messages(spark, folder), expected)


def test_archive_rejects(spark, folder):
    expected = [
        {"file_name": row["file_name"], "line_no": row["line_no"], "reason": reason}
        for row in table(folder, "archive_lines")
        if (reason := plain.get_reject_reason(row["line"]))
    ]
    assert_same_rows(deliveries.archive_rejects(spark, folder), expected)


def test_import_file_manifest(spark, folder):
    expected = []
    for kind, table_name, extension, imported_rows in (
        ("export", "export_rows", ".csv", plain.load_export_messages(folder)),
        ("archive", "archive_lines", ".gz", plain.load_archive_messages(folder)),
    ):
        for file_name, record_count in Counter(
            row["file_name"] for row in table(folder, table_name)
        ).items():
            dates = [
                row["posted_at"]
                for row in imported_rows
                if row["file_name"] == file_name
            ]
            expected.append(
                {
                    "kind": kind,
                    "file_name": file_name,
                    "picked_up": extension in file_name,
                }
                | {"records": record_count, "imported": len(dates)}
                | {"first_posted": min(filter(None, dates), default=None)}
                | {"last_posted": max(filter(None, dates), default=None)}
            )
    assert_same_rows(deliveries.import_file_manifest(spark, folder), expected)


def test_archive_locale_mix(spark, folder):
    groups = plain.group_rows(
        plain.load_accepted_posts(folder),
        lambda post: (post["posted_at"].date(), post["lang"]),
    )
    expected = [
        {"post_day": day, "locale": locale, "admitted": "nl" in locale}
        | {"lines": len(posts), "posts": len({post["url"] for post in posts})}
        for (day, locale), posts in groups.items()
    ]
    assert_same_rows(deliveries.archive_locale_mix(spark, folder), expected)


def test_cross_source_overlap(spark, folder):
    url_suffixes = (
        (row["url"] or "").partition("/status/")[2]
        for row in table(folder, "export_rows")
    )
    counts_by_source = {
        "export_records": Counter(
            int(id_match[0])
            for suffix in url_suffixes
            if (id_match := regex.match("[0-9]+", suffix))
        ),
        "archive_records": Counter(
            int(post["url"]) for post in plain.load_accepted_posts(folder)
        ),
        "live_records": Counter(row["id"] for row in table(folder, "live_statuses")),
    }
    source_counts = Counter(
        post_id for id_counts in counts_by_source.values() for post_id in id_counts
    )
    expected = [
        {"post_id": post_id}
        | {name: id_counts[post_id] for name, id_counts in counts_by_source.items()}
        for post_id in source_counts
        if source_counts[post_id] > 1
    ]
    assert_same_rows(deliveries.cross_source_overlap(spark, folder), expected)


def test_validate_message_dump(spark, folder):
    def find_violations(document):
        fields = ("_id", "metadata", "message", "author", "reports")
        yield from (f"missing:{key}" for key in fields if document.get(key) is None)
        if isinstance(metadata := document.get("metadata"), dict):
            required = ("type", "message_words", "source", "source_import")
            yield from (
                f"missing:metadata.{key}"
                for key in required
                if metadata.get(key) is None
            )
            if metadata.get("type") not in (None, "post", "comment"):
                yield "bad_type"
        if isinstance(entries := document.get("reports"), list):
            for key, allowed_types in (("id", [str]), ("score", [int, float])):
                if any(
                    not isinstance(entry, dict)
                    or type(entry.get(key)) not in allowed_types
                    for entry in entries
                ):
                    yield f"entry_{key}"

    documents = {
        row["line_id"]: plain.parse_json_object(row["line"])
        for row in table(folder, "dump_lines")
    }
    expected = [
        {"line_id": line_id, "violation": violation}
        for line_id, document in documents.items()
        for violation in (
            ["malformed"] if document is None else find_violations(document)
        )
    ]
    assert_same_rows(deliveries.validate_message_dump(spark, folder), expected)


def test_export_store_dump(spark, folder):
    def drop_null_fields(value):
        if isinstance(value, dict):
            return {
                key: cleaned
                for key, item in value.items()
                if (cleaned := drop_null_fields(item)) is not None
            }
        if isinstance(value, list):
            return [drop_null_fields(item) for item in value]
        return (
            None if isinstance(value, float) and not plain.is_finite(value) else value
        )

    exported = {
        row["message_id"]: row
        for row in collect_rows(store.export_store_dump(spark, folder))
    }
    assert len(exported) == len(table(folder, "stored_messages"))
    for stored in table(folder, "stored_messages"):
        date = plain.get_nested_field(stored, "metadata", "date")
        url = plain.get_nested_field(stored, "metadata", "url")
        epoch_ms = date and (date - plain.EPOCH) // timedelta(milliseconds=1)
        numeric_url = (
            url
            if regex.fullmatch("[1-9][0-9]*", url or "") and int(url) < 2**63
            else None
        )
        extended_json = {
            "date": date and {"$date": epoch_ms},
            "url": {"$numberLong": url} if numeric_url else url,
        }
        metadata = stored["metadata"] and stored["metadata"] | extended_json
        document = stored | {"_id": {"$oid": stored["_id"]}, "metadata": metadata}
        row = exported[stored["_id"]]
        assert json.loads(row.pop("line")) == drop_null_fields(document)
        assert (row["date_ms"], row["number_url"], row["link_url"]) == (
            epoch_ms,
            numeric_url,
            None if numeric_url else url,
        )
        assert (row["message"], row["entries"]) == (
            stored["message"],
            len(stored["reports"] or []),
        )


def test_live_import_stream(spark, folder):
    assert_same_rows(
        streams.live_import_stream(spark, folder), plain.load_live_messages(folder)
    )


def test_live_stream_to_store(spark, folder):
    expected = plain.summarize_store(
        plain.analysed(folder, plain.load_live_messages(folder))
    )
    assert_same_rows(streams.live_stream_to_store(spark, folder), expected)


def test_queue_to_store_stream(spark, folder):
    expected = plain.summarize_store(
        plain.analysed(folder, plain.load_ingested_messages(folder))
    )
    assert_same_rows(streams.queue_to_store_stream(spark, folder), expected)


def test_saver_write_log_stream(spark, folder):
    assert_same_rows(
        streams.saver_write_log_stream(spark, folder), plain.compute_write_log(folder)
    )


def test_translated_sentiment_equals_rating_the_translated_posts(
    spark, folder, tmp_path
):
    glossary = {
        row["word"]: plain.tokens(row["english"])
        for row in table(folder, "glossary")
        if row["lang"] == "nl"
    }
    translations, untranslated_counts = {}, Counter()
    for row in plain.load_dutch_messages(folder):
        tokens = plain.tokens(row["message"])
        untranslated = [word for word in tokens if not glossary.get(word)]
        english = " ".join(
            translated for word in tokens for translated in glossary.get(word) or [word]
        )
        translations[row["arrival"]] = {
            "english": english,
            "n_words": len(tokens),
            "translated_words": len(tokens) - len(untranslated),
        }
        untranslated_counts.update(untranslated)
    posts = [
        {"arrival": arrival, "metadata": {"lang": "en"}, "message": row["english"]}
        for arrival, row in translations.items()
    ]
    lookup_tables = {
        name: table(folder, name) for name in ("report_defs", "sentiment_lexicon")
    }
    english_folder = rough_tables.write(
        tmp_path, lookup_tables | {"incoming_messages": posts}
    )
    scored = run_sql(english_folder, messages_sql.SENTIMENT_SCORES)
    assert {np.sign(row["polarity"] or 0) for row in scored} == {-1, 0, 1}
    expected = [
        row
        | (dict.fromkeys if row["polarity"] is None else dict)(
            translations[row["arrival"]]
        )
        for row in scored
    ]
    assert_same_rows(
        messages.translated_sentiment(spark, folder, str(tmp_path / "left")), expected
    )
    assert (
        dict(read_current(spark, str(tmp_path / "left")).collect())
        == untranslated_counts
    )


def test_purge_deleted_posts(spark, folder, tmp_path):
    def parse_long(digits):
        return int(digits) if digits and int(digits) < 2**63 else None

    def parse_status_id(url):
        return parse_long(
            next(iter(regex.findall("/status/([0-9]*)", url or "")), None)
        )

    def get_stored_post_id(row):
        url = plain.get_nested_field(row, "metadata", "url") or ""
        return (
            parse_long(url) if regex.fullmatch("[0-9]+", url) else parse_status_id(url)
        )

    def parse_deleted_ids(line):
        match plain.parse_json_object(line):
            case {"delete": {"status": {"id": post_id}}} if (
                type(post_id) is int and -(2**63) <= post_id < 2**63
            ):
                yield post_id

    id_extractors = {
        "stored_messages": get_stored_post_id,
        "export_rows": lambda row: parse_status_id(row["url"]),
        "archive_lines": lambda row: (
            None
            if plain.get_reject_reason(row["line"])
            else json.loads(row["line"])["id"]
        ),
        "live_statuses": lambda row: row["id"],
    }
    delete_counts = Counter(
        post_id
        for row in table(folder, "archive_lines")
        for post_id in parse_deleted_ids(row["line"])
    )
    counts_per_table = [
        Counter(map(extract_id, table(folder, name)))
        for name, extract_id in id_extractors.items()
    ]
    expected = [
        (post_id, count, *(id_counts[post_id] for id_counts in counts_per_table))
        for post_id, count in sorted(delete_counts.items())
    ]
    assert (
        sorted(map(tuple, purge_deleted(spark, folder, str(tmp_path)).collect()))
        == expected
        != []
    )
    for name, extract_id in id_extractors.items():
        remaining_rows = [
            row for row in table(folder, name) if extract_id(row) not in delete_counts
        ]
        assert_same_rows(
            read_current(spark, str(tmp_path / f"{name}.parquet")), remaining_rows
        )


def test_home_location_spread(spark, folder):
    def get_most_frequent(cells):
        return min(Counter(cells).items(), key=lambda item: (-item[1], item[0]))[0]

    def get_screen_name(status):
        return (plain.get_nested_field(status, "author", "screen_name") or "").lower()

    posts_by_user = plain.group_rows(
        plain.load_deduplicated_statuses(folder), get_screen_name
    )
    posts_by_user.pop("", None)
    neighbors, homes = {user: set() for user in posts_by_user}, {}
    for user, posts in posts_by_user.items():
        mentions = {
            name.lower()
            for post in posts
            for name in regex.findall(
                f"@({plain.NAME_CHAR_PATTERN}+)", post["text"] or ""
            )
        }
        for neighbor in mentions & posts_by_user.keys() - {user}:
            neighbors[user].add(neighbor)
            neighbors[neighbor].add(user)
        if points := [
            point for post in posts if (point := plain.get_point_in_region(post))
        ]:
            homes[user] = (
                *get_most_frequent((int(lon * 4), int(lat * 4)) for lon, lat in points),
                0,
            )
    for round_no in range(1, len(posts_by_user)):
        unlocated_users = posts_by_user.keys() - homes.keys()
        votes = {
            user: [homes[neighbor][:2] for neighbor in neighbors[user] & homes.keys()]
            for user in unlocated_users
        }
        homes |= {
            user: (*get_most_frequent(cells), round_no)
            for user, cells in votes.items()
            if cells
        }
    expected = [
        dict(
            zip(
                ("person", "cell_x", "cell_y", "round_no"),
                (plain.pseudonymize(user), *homes.get(user, [None] * 3)),
            )
        )
        for user in posts_by_user
    ]
    assert_same_rows(insights.home_location_spread(spark, folder), expected)


def test_seed_set_growth(spark, folder):
    vectors = plain.word_vectors(folder)
    vocabulary = np.array(list(vectors))
    unit_vectors = np.array(
        [vector / (np.linalg.norm(vector) or 1) for vector in vectors.values()]
    )
    expected = []
    for report_id, seeds in plain.load_active_seeds(folder, vectors).items():
        hops, reached = {}, set(seeds)
        while frontier := reached - hops.keys():
            hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
            reached = set(
                vocabulary[
                    (
                        unit_vectors[np.isin(vocabulary, list(hops))] @ unit_vectors.T
                        >= 0.6
                    ).any(axis=0)
                ].tolist()
            )
        expected += [
            {"report_id": report_id, "word": word, "hops": count}
            for word, count in hops.items()
        ]
    assert_same_rows(words.seed_set_growth(spark, folder), expected)


@pytest.mark.parametrize(
    "check",
    [test_queue_to_store_stream, test_home_location_spread, test_seed_set_growth],
)
def test_large_input_code_paths_return_same_rows(
    spark, rough_folder, as_if_huge, check
):
    check(spark, rough_folder)


def test_seed_growth_uses_tiling_above_model_size_limit(spark, rough_folder, settings):
    settings(MODEL_BYTES.setting, 200)
    with mock.patch.object(
        growth, "_near_by_tiles", wraps=growth._near_by_tiles
    ) as tiled_search_spy:
        test_seed_set_growth(spark, rough_folder)
    assert tiled_search_spy.called


def test_glossary_too_large_to_broadcast_returns_same_rows(
    spark, rough_folder, as_if_huge, tmp_path
):
    test_translated_sentiment_equals_rating_the_translated_posts(
        spark, rough_folder, tmp_path
    )


@pytest.mark.parametrize(
    "query",
    [
        messages.ingest_messages,
        messages.translated_sentiment,
        deliveries.archive_rejects,
        deliveries.purge_deleted_posts,
        deliveries.import_file_manifest,
        store.export_store_dump,
        streams.live_import_stream,
        streams.live_stream_to_store,
        streams.queue_to_store_stream,
        streams.raw_feed_all_analysers_stream,
        streams.saver_write_log_stream,
        insights.home_location_spread,
        words.seed_set_growth,
    ],
)
def test_query_handles_empty_tables(spark, empty_folder, query):
    assert collect_rows(query(spark, empty_folder)) == []
