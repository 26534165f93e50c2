"""Naive row-by-row reference implementations for results that cannot be expressed in SQL."""

import hashlib
import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import regex

from tests.helpers import table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NAME_CHAR_PATTERN = r"[\p{L}\p{N}_]"
LOCALES = {
    "nl": "nl_NL",
    "en": "en_US",
    "de": "de_DE",
    "fr": "fr_FR",
    "es": "es_ES",
    "tr": "tr_TR",
}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_nested_field(row, *path):
    for name in path:
        row = (row or {}).get(name)
    return row


def is_finite(value):
    return value is not None and math.isfinite(value)


def pseudonymize(name):
    return (
        None
        if name is None
        else hashlib.blake2b(
            name.encode(), digest_size=12, person=b"fixture-key"
        ).hexdigest()
    )


def pseudonymize_mentions(text):
    return text and regex.sub(
        f"@({NAME_CHAR_PATTERN}+)", lambda match: "@" + pseudonymize(match[1]), text
    )


def tokens(text):
    cleaned_text = regex.sub(
        r"(https?://|@)[^\t-\r\x1c-\x1f\x85\p{Z}]+", " ", (text or "").lower()
    )
    return regex.findall(f"{NAME_CHAR_PATTERN}+-?{NAME_CHAR_PATTERN}*", cleaned_text)


def is_retweet(text):
    return (
        regex.match(
            rf"[\t-\r\x1c-\x1f\x85\p{{Z}}]*[rR][tT](?!{NAME_CHAR_PATTERN})", text or ""
        )
        is not None
    )


def parse_timestamp(text, pattern, time_format):
    if not isinstance(text, str) or not regex.fullmatch(pattern, text, regex.ASCII):
        return None
    try:
        timestamp = (
            datetime.strptime(text, time_format)
            if time_format
            else datetime.fromisoformat(text)
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_plain_timestamp(text):
    return parse_timestamp(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_reject_reason(line):
    post = parse_json_object(line)
    if post is None:
        return "malformed"
    user = post.get("user")
    millis = post.get("timestamp_ms")
    checks = {
        "text": isinstance(post.get("text", 0), str | None),
        "user": isinstance(user, dict) and isinstance(user.get("name", 0), str | None),
        "timestamp_ms": type(millis) in (str, int)
        and regex.fullmatch("[0-9]{1,14}", str(millis)),
        "id": type(post.get("id")) is int and -(2**63) <= post["id"] < 2**63,
        "lang": isinstance(post.get("lang"), str),
    }
    return next((name for name, passed in checks.items() if not passed), None)


def parse_report_definition(line):
    """Return the recognised fields in a JSON line, or None if it is not a valid report definition."""
    document = parse_json_object(line) or {}
    field_types = {
        "_id": str,
        "name": str,
        "enabled": bool,
        "type": str,
        "mode": str,
        "parameters": list,
    }
    fields = {name: document[name] for name in field_types if name in document}
    if isinstance(fields.get("_id"), dict) and isinstance(
        fields["_id"].get("$oid"), str
    ):
        fields["_id"] = fields["_id"]["$oid"]
    if fields.get("name") is None or not all(
        isinstance(value, field_types[name] | None) for name, value in fields.items()
    ):
        return None
    return (
        fields
        if all(isinstance(word, str) for word in fields.get("parameters") or [])
        else None
    )


def load_reports_after_dump(folder):
    """Return the report table after upserting the dump, with None for IDs that must be generated."""
    reports = {row["name"]: dict(row) for row in table(folder, "report_defs")}
    used_ids = {row["_id"] for row in reports.values()}
    lines = sorted(table(folder, "report_dump_lines"), key=lambda row: row["line_id"])
    for definition in filter(
        None, (parse_report_definition(row["line"]) for row in lines)
    ):
        supplied_id = definition.pop("_id", None)
        defaults = dict.fromkeys(["enabled", "type", "mode", "parameters"]) | {
            "_id": None if supplied_id in used_ids else supplied_id
        }
        reports.setdefault(definition["name"], defaults).update(definition)
        used_ids.add(supplied_id)
    return list(reports.values())


def enumerate_file_records(folder, table_name, order_col):
    for _, records in sorted(
        group_rows(table(folder, table_name), lambda row: row["file_name"]).items()
    ):
        yield from enumerate(sorted(records, key=lambda row: row[order_col]))


def message(url, posted_at, author, text, message_type, importer, locale="nl_NL.UTF-8"):
    return {
        "url": url,
        "posted_at": posted_at,
        "author": pseudonymize(author),
        "message": pseudonymize_mentions(text),
        "type": message_type,
        "source": "twitter",
        "source_import": importer,
        "lang": locale,
    }


def load_export_messages(folder):
    return [
        {"file_name": row["file_name"], "record_no": record_no}
        | message(
            row["url"] or None,
            parse_plain_timestamp(row["datum"]),
            row["auteur"] or None,
            row["bericht_tekst"],
            row["type"] or None,
            "coosto",
        )
        for record_no, row in enumerate_file_records(folder, "export_rows", "row_no")
        if ".csv" in row["file_name"] and row["bericht_tekst"]
    ]


def load_accepted_posts(folder):
    for record_no, row in enumerate_file_records(folder, "archive_lines", "line_no"):
        if get_reject_reason(row["line"]) is None:
            post = json.loads(row["line"])
            lang_code = post["lang"]
            locale = (
                f"{LOCALES[lang_code.lower()]}.UTF-8"
                if lang_code.lower() in LOCALES
                else f"{lang_code}.utf-8"
            )
            posted_at = EPOCH + timedelta(milliseconds=int(post["timestamp_ms"]))
            fields = message(
                str(post["id"]),
                posted_at,
                post["user"]["name"],
                post["text"],
                "post",
                "twinl",
                locale,
            )
            yield {"file_name": row["file_name"], "record_no": record_no} | fields


def load_archive_messages(folder):
    return [
        post
        for post in load_accepted_posts(folder)
        if ".gz" in post["file_name"] and "nl" in post["lang"]
    ]


def compute_daily_totals(messages):
    distinct_cols = {"posts": "url", "authors": "author", "files": "file_name"}
    return [
        {"post_day": day, "messages": len(day_messages)}
        | {
            name: len({row[source] for row in day_messages} - {None})
            for name, source in distinct_cols.items()
        }
        for day, day_messages in group_rows(
            messages, lambda row: row["posted_at"].date()
        ).items()
    ]


def is_valid_point(point):
    return point is not None and len(point) == 2 and all(map(is_finite, point))


def is_in_region(status):
    point = get_nested_field(status, "coordinates", "coordinates")
    rings = get_nested_field(status, "place", "bounding_box", "coordinates") or []
    corners = (
        [point]
        if is_valid_point(point)
        else [
            vertex for ring in rings for vertex in ring or [] if is_valid_point(vertex)
        ]
    )
    if not corners:
        return False
    (west, south), (east, north) = np.min(corners, axis=0), np.max(corners, axis=0)
    return (
        east >= 3.31497114423
        and west <= 7.09205325687
        and north >= 50.803721015
        and south <= 53.5104033474
    )


def get_point_in_region(status):
    point = get_nested_field(status, "coordinates", "coordinates")
    return point if is_valid_point(point) and is_in_region(status) else None


def load_sorted_statuses(folder):
    return sorted(
        table(folder, "live_statuses"), key=lambda status: status["received_at"]
    )


def load_deduplicated_statuses(folder):
    return [
        duplicates[0]
        for duplicates in group_rows(
            load_sorted_statuses(folder), lambda status: status["id"]
        ).values()
    ]


def load_live_messages(folder):
    def parse_created_at(status):
        pattern = r"[A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
        return parse_timestamp(
            (status["created_at"] or "")[4:], pattern, "%b %d %H:%M:%S %z %Y"
        )

    return [
        {"received_at": row["received_at"]}
        | message(
            str(row["id"]),
            parse_created_at(row),
            get_nested_field(row, "author", "name"),
            row["text"],
            "post",
            "live_twitter",
        )
        for row in load_sorted_statuses(folder)
        if row["lang"] == "nl" and is_in_region(row)
    ]


def load_dutch_messages(folder):
    dutch_rows = (
        row
        for row in table(folder, "incoming_messages")
        if "nl" in (get_nested_field(row, "metadata", "lang") or "")
    )
    return sorted(dutch_rows, key=lambda row: row["arrival"])


def load_ingested_messages(folder):
    for row in load_dutch_messages(folder):
        meta = row["metadata"]
        fields = message(
            meta["url"],
            meta["date"],
            row["author"],
            row["message"],
            meta["type"],
            meta["source_import"],
        )
        yield {"arrival": row["arrival"]} | fields


def word_vectors(folder):
    return {
        row["word"]: np.array(row["vector"]) for row in table(folder, "word_vectors")
    }


def load_active_seeds(folder, vocabulary):
    seeds = {
        report["_id"]: [
            word for word in report["parameters"] or [] if word in vocabulary
        ]
        for report in table(folder, "report_defs")
        if report["enabled"] and report["type"] in (None, "wordvec")
    }
    return {report_id: words for report_id, words in seeds.items() if words}


def cosine_similarity(a, b):
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / norm_product) if norm_product else 0.0


def analysed(folder, messages):
    """Yield the imported messages that pass cleaning, with each topic result as a tuple of all its fields."""
    vectors = word_vectors(folder)
    topics = {
        key: np.mean([vectors[s] for s in seeds], axis=0)
        for key, seeds in load_active_seeds(folder, vectors).items()
    }
    for row in messages:
        text = row["message"] or ""
        if "rt" in text.lower() or "http" in text:
            continue
        known_words = tuple(word for word in tokens(text) if word in vectors)
        mean_vector = (
            np.mean([vectors[word] for word in known_words], axis=0)
            if known_words
            else 0
        )
        weight = (
            15
            * len(known_words)
            / (15 * len(known_words) + 1)
            / (2 if row["type"] == "comment" else 1)
        )
        results = {
            (
                report_id,
                cosine_similarity(topic, mean_vector) * weight,
                known_words,
                None,
                None,
            )
            for report_id, topic in topics.items()
        }
        yield row | {"message": text.lower(), "results": results}


def load_stored_messages(folder, table_name="stored_messages", order_col="_id"):
    """Yield stored messages or deliveries in the same format as `analysed`."""

    def to_hashable(value):
        return (
            tuple(value)
            if isinstance(value, list)
            else math.nan if value != value else value
        )

    for row in sorted(table(folder, table_name), key=lambda row: row[order_col]):
        meta = row["metadata"] or defaultdict(lambda: None)
        results = {
            tuple(map(to_hashable, entry.values()))
            for entry in row["reports"] or []
            if entry
        }
        yield row | meta | {
            "url": meta["url"],
            "posted_at": meta["date"],
            "results": results,
        }


def summarize_store(messages):
    for url, duplicates in group_rows(messages, lambda row: row["url"]).items():
        if url is None:
            continue
        first_record = {
            name: duplicates[0][name]
            for name in ("url", "author", "message", "posted_at", "source_import")
        }
        results_by_report = group_rows(
            set().union(*(duplicate["results"] for duplicate in duplicates)),
            lambda result: result[0],
        )
        for report_id, results in (results_by_report or {None: []}).items():
            best_score = max(
                (result[1] for result in results if is_finite(result[1])), default=None
            )
            yield first_record | {
                "report_id": report_id,
                "entries": len(results),
                "best_score": best_score,
            }


def compute_write_log(folder, batch_size=100):
    results_by_url, log = defaultdict(set), {}
    for row in load_stored_messages(folder):
        results_by_url[row["url"]] |= row["results"]
    results_by_url.pop(None, None)
    for offset, row in enumerate(load_stored_messages(folder, "save_queue", "arrival")):
        count_cols = (
            "deliveries",
            "set_aside",
            "inserted",
            "extended",
            "unchanged",
            "entries_added",
        )
        batch_stats = log.setdefault(offset // batch_size, dict.fromkeys(count_cols, 0))
        url = row["url"]
        new_results = (
            set() if url is None else row["results"] - results_by_url.get(url, set())
        )
        outcome = (
            "inserted"
            if url not in results_by_url
            else "extended" if new_results else "unchanged"
        )
        batch_stats["set_aside" if url is None else outcome] += 1
        batch_stats["deliveries"] += 1
        batch_stats["entries_added"] += len(new_results)
        if url is not None:
            results_by_url[url] |= new_results
        batch_stats |= {
            "batch_no": offset // batch_size,
            "last_arrival": row["arrival"],
            "store_records": len(results_by_url),
        }
    return list(log.values())


def compute_best_scores(folder):
    """Yield (stored message, report ID, best score) tuples."""
    for row in table(folder, "stored_messages"):
        valid_entries = [
            entry
            for entry in row["reports"] or []
            if entry and entry["id"] and is_finite(entry["score"])
        ]
        for report_id, entries in group_rows(
            valid_entries, lambda entry: entry["id"]
        ).items():
            yield row, report_id, max(entry["score"] for entry in entries)


def compute_author_unit_vectors(folder):
    vectors, sums = word_vectors(folder), Counter()
    for row in table(folder, "stored_messages"):
        for word in get_nested_field(row, "metadata", "message_words") or []:
            if row["author"] is not None and word in vectors:
                sums[row["author"]] = sums[row["author"]] + vectors[word]
    return {
        author: total / np.linalg.norm(total)
        for author, total in sums.items()
        if total.any()
    }


def compute_auc(positives, negatives):
    differences = np.subtract.outer(positives, negatives)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def count_same_category_neighbours(model_rows):
    """Count how many of 16 test words in four categories have their nearest neighbour in the same category."""
    categories = (
        "ziek griep hoesten verkouden",
        "regen storm wind sneeuw",
        "file trein vertraging bus",
        "voetbal doelpunt keeper wedstrijd",
    )
    category_by_word = {
        word: category for category in categories for word in category.split()
    }
    vectors = {row["word"]: np.array(row["vector"]) for row in model_rows}

    def find_nearest_neighbour(word):
        return max(
            category_by_word.keys() - {word},
            key=lambda other: cosine_similarity(vectors[word], vectors[other]),
        )

    return sum(
        category_by_word[find_nearest_neighbour(word)] == category
        for word, category in category_by_word.items()
    )
