"""Small test tables with nulls, duplicates, skewed keys and boundary values.

All names, posts and deliberately corrupted lines are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from postlens.functions.geo import NETHERLANDS
from postlens.sources.tables import TABLES
from tests.helpers import create_arrow_table

START = datetime(2018, 1, 1, tzinfo=UTC)
FIRST_ID = 2**53 + 1
WEST, SOUTH, EAST, NORTH = NETHERLANDS

VECTORS = {
    "ziek": [1, 0, 0, 0.1],
    "griep": [0.8, 0.5, 0, 0],
    "koorts": [0.3, 0.9, 0.1, 0],
    "moe": [0, 0.7, 0.7, 0],
    "blij": [0, -0.7, -0.7, 0],
    "regen": [0, 0, 1, 0.2],
    "storm": [0.1, 0, 2, 3],
    "één": [-0.3, 0.2, 0.1, 0.9],
    "a-b": [0.5, -0.5, 0.25, -1],
    "leeg": [0, 0, 0, 0],
    "niet": [-1, 0.01, 0.3, 0],
    "heel": [0.2, 0.2, -0.9, 0.4],
}
WORDS = [
    *VECTORS,
    "goed",
    "slecht",
    "beetje",
    "zomaar",
    "good",
    "not",
    "onbekend",
    "m²",
    "東京",
    "𝒜𝒷",
]
FRAGMENTS = [
    *WORDS * 3,
    *(
        "niet heel goed",
        "heel heel goed",
        "niet zomaar goed",
        "moe blij",
        "ZIEK",
        "Één",
        "a-b-c",
        "ziek-",
        "zo'n",
    ),
    *(
        "@bart",
        "@Anna",
        "@anna,",
        "@Zoë",
        "@httpfan",
        "@",
        "@@piet",
        "a@example.com",
        "@piet-rt",
        "r@kees",
        "@kees",
    ),
    *(
        "#Griep",
        "#griep",
        "##a_1",
        "#",
        "x#é",
        "HTTP://X.EXAMPLE",
        "https://x.example/a",
        "http",
        "sport",
        "rtx",
    ),
    *(
        "😷",
        "❤️",
        "e\u0301",
        "a;b",
        '"',
        '""x',
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        "\u2028",
        "\x00",
    ),
]
SEPARATORS = [" "] * 12 + ["\u00a0", "\t", "\u200b", "\x85", "\x1c", ""]
NAMES = ["anna"] * 4 + ["Anna", "bart", "Zoë", "piet", "kees", "httpfan", "", " ", None]
PSEUDONYMS = [f"{i:024x}" for i in range(24)]
REPORTS = [
    (
        "r1",
        "Word vectoring",
        True,
        None,
        None,
        ["ziek", "griep", "ziek", "koorts", "Ziek", None],
    ),
    ("r2", "Weer", True, "wordvec", "x", ["regen", "storm"]),
    ("r3", "Opgeheven", True, "wordvec", None, ["moe", "blij"]),
    ("r4", "examens", None, "wordvec", None, ["sport"]),
    ("r5", "Examens", False, "nlp", "sentiment", None),
    ("r6", "Stemming", True, "nlp", "sentiment", []),
    ("r7", "Zonder modus", True, "nlp", None, [None]),
    ("r8", "Leeg", True, "wordvec", None, None),
    ("r9", "Tikfout", True, "Wordvec", None, ["ziek", "b", "a", "b"]),
    ("r10", "Leeftijd", True, "age", None, ["rtx"]),
]
LEXICON = [
    ("nl", "goed", "term", 0.75, 0.625, None),
    ("nl", "slecht", "term", -0.875, 0.25, None),
    ("nl", "moe", "term", None, None, 3.0),
    ("nl", "heel", "intensifier", 0.5, None, 1.75),
    ("nl", "beetje", "intensifier", None, None, None),
    ("nl", "niet", "negator", None, None, None),
    ("en", "good", "term", 0.5, 0.5, None),
    ("en", "heel", "term", -0.25, 0.125, None),
    ("en", "not", "negator", None, None, None),
]
GLOSSARY = [
    *(
        ("nl", "goed", " Good! "),
        ("nl", "niet", "not"),
        ("nl", "zomaar", "heel niet"),
        ("nl", "slecht", "not good"),
    ),
    *(
        ("nl", "moe", None),
        ("nl", "ziek", "?!"),
        ("nl", "Regen", "rain"),
        ("NL", "storm", "gale"),
        ("de", "goed", "x"),
    ),
]
POINTS = [
    [WEST, SOUTH],
    [EAST, NORTH],
    [52.0, 5.0],
    [0.0, 0.0],
    [5.0],
    [5.0, 52.0, 1.0],
    [math.nan, 52.0],
    [5.0, None],
]
RINGS = [
    *(
        [[[4.0, 51.0], [5.0, 52.0]]],
        [[[0.0, 40.0], [20.0, 60.0]]],
        [[[0.0, 40.0]], None, [[WEST, SOUTH]]],
    ),
    *([[[8.0, 51.0], [9.0, 52.0], [-math.inf, 52.0]]], [[[5.0], None]], [[]], [], None),
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    "42",
    "geen json",
    "{}",
    "{'id': 1}",
    '{"id": NaN}',
    '{"id": 01}',
]
DELETE_NOTICE_IDS = [FIRST_ID, FIRST_ID, FIRST_ID + 9, 7, -1, 2**63, "0", 0.0]
DELETE_NOTICES = [
    *(
        json.dumps({"delete": {"status": {"id": status_id}}})
        for status_id in DELETE_NOTICE_IDS
    ),
    '{"delete": 1, "\\u0064elete": {"status": {"id": 1, "id": 12}}}',
    '{"Delete": {"status": {"id": 0}}}',
    '{"delete": {"status": {"id": 0}}} x',
]
JSON_VALUES = [None, True, 1.5, 7, "7", "", [], {}, ["a", 1, None], 2**63, -5, 1e22]
MARKUP = [
    *("{{a|{{b|{{c}}}}}}", "{{open", "}}", "{{{x}}}", "<!-- weg\n-->", "<!-- open"),
    *('<ref name="a"/>', "<ref>bron</ref>", "<b>vet</b>", "a < b > c"),
    *(
        "[http://x.example label]",
        "[https://x.example]",
        "[[a|b|tekst]]",
        "[[los]]",
        "[[open",
    ),
    *(
        "abcdefghijklmno",
        "abcdefghijklmnop",
        "x",
        "&amp;",
        "</page>",
        "\r\n",
        "\x01",
        "𝒜" * 15,
        "𝒜" * 16,
    ),
]


def build_tables(seed=7):
    """Return a mapping from each table name to its rows as a list of dicts."""
    gen = _RowGenerator(seed)
    statuses = [gen.status(i) for i in range(300)]
    annotations = [gen.annotation() for _ in range(250)]
    export_files = [
        "a.csv",
        "a.csv",
        "b +1%20[x].csv.bak",
        "c.CSV",
        "é.csv",
        "_f.csv",
        ".g.csv",
    ]
    archive_files = [
        "a.json.gz",
        "a.json.gz",
        "b +1%20[x].gz",
        "c.jsonl",
        "d.gz.1",
        "_e.gz",
    ]
    return {
        "export_rows": [
            gen.export_row(gen.pick(export_files), i * 3 - 9) for i in range(200)
        ],
        "archive_lines": [
            {
                "file_name": gen.pick(archive_files),
                "line_no": i * 5 - 20,
                "line": gen.post_line(),
            }
            for i in range(400)
        ]
        + [
            {"file_name": "c.jsonl", "line_no": 5000 + i, "line": line}
            for i, line in enumerate(DELETE_NOTICES)
        ],
        "live_statuses": statuses + statuses[:20],
        "incoming_messages": [gen.incoming(i * 7 - 30) for i in range(450)],
        "save_queue": [gen.analysed() | {"arrival": i * 3 - 10} for i in range(230)],
        "stored_messages": [
            gen.analysed() | {"_id": f"{i * 37 % 401:024x}"} for i in range(400)
        ],
        "dump_lines": [{"line_id": i * 2, "line": gen.dump_line()} for i in range(300)],
        "annotations": annotations + annotations[:30],
        "wiki_pages": [gen.page(i) for i in range(420)],
        "report_defs": [
            dict(zip(("_id", "name", "enabled", "type", "mode", "parameters"), row))
            for row in REPORTS
        ],
        "word_vectors": [
            {"word": word, "vector": vector} for word, vector in VECTORS.items()
        ],
        "sentiment_lexicon": [
            dict(
                zip(
                    ("lang", "word", "role", "polarity", "subjectivity", "intensity"),
                    row,
                )
            )
            for row in LEXICON
        ],
        "glossary": [dict(zip(("lang", "word", "english"), row)) for row in GLOSSARY],
        "report_dump_lines": [
            {"line_id": i * 2, "line": gen.report_line()} for i in range(300)
        ],
    }


def write(folder, tables):
    """Write each table to Parquet in shuffled row order. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        pq.write_table(
            create_arrow_table(random.Random(1).sample(rows, len(rows)), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class _RowGenerator(random.Random):
    def pick(self, values):
        return self.choice(list(values))

    def mostly(self, default, *edge_cases, share=0.12):
        return self.pick(edge_cases) if self.random() < share else default

    def text(self):
        body = "".join(
            self.pick(FRAGMENTS) + self.pick(SEPARATORS)
            for _ in range(self.randint(1, 6))
        )
        return self.mostly(
            body,
            None,
            "",
            "  ",
            "RT",
            f"RT @anna: {body}",
            f"\u00a0rt@{body}",
            "ziek ziek",
            share=0.25,
        )

    def time(self):
        return START + timedelta(
            hours=12 * self.randint(0, 50),
            microseconds=self.pick([0, 0, 0, -1, 1, 1500]),
        )

    def post_id(self):
        return FIRST_ID if self.random() < 0.3 else FIRST_ID + self.randint(1, 150)

    def url(self):
        return self.mostly(
            str(self.post_id()),
            None,
            "",
            "007",
            "0",
            "-1",
            str(2**63),
            "12\n",
            "https://x.example/é",
        )

    def metadata(self):
        return {
            "date": self.mostly(
                self.time(), None, datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
            ),
            "url": self.url(),
            "type": self.pick(["post", "post", "comment", "Comment", None]),
            "source": "twitter",
            "source_import": self.pick(["first", "second", None]),
            "lang": self.mostly(
                "nl_NL.UTF-8", "en_US.UTF-8", "NL", "only", "n", "", None, share=0.25
            ),
        }

    def incoming(self, arrival):
        metadata = self.mostly(self.metadata(), None, {}, share=0.06)
        return {
            "arrival": arrival,
            "message": self.text(),
            "author": self.pick(NAMES),
            "metadata": metadata,
        }

    def result(self):
        edge_case_numbers = (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
        entry = {
            "id": self.pick(["r1", "r1", "r1", "r2", "r2", "r4", "weg", None]),
            "score": self.mostly(
                self.randint(-4, 16) / 20, *edge_case_numbers, share=0.3
            ),
            "scored_words": self.pick([[], [], ["ziek"], [None], None]),
            "polarity": self.mostly(
                None, -0.5, 0.25, 0.75, *edge_case_numbers, share=0.5
            ),
        }
        return self.mostly(
            entry,
            None,
            {},
            {"id": "r3", "score": 0.5},
            {"id": "r2", "score": -0.0, "scored_words": []},
        )

    def analysed(self):
        author_index = self.pick([0, self.randrange(24), self.randrange(24)])
        mention_targets = [
            PSEUDONYMS[(author_index + offset) % 24] for offset in (-2, 0, 2)
        ] + PSEUDONYMS[:1]
        mentions = "".join(
            f"x@{self.pick(mention_targets)}{self.pick(' ,é_0')}"
            for _ in range(self.randint(0, 2))
        )
        words = self.mostly(
            self.choices([*WORDS, None], k=self.randint(0, 5)), None, ["moe", "blij"]
        )
        return {
            "message": self.mostly(f"{mentions} {self.text()}", None),
            "author": self.mostly(PSEUDONYMS[author_index], None, "", "stil"),
            "metadata": self.mostly(
                self.metadata() | {"message_words": words}, None, share=0.04
            ),
            "reports": self.mostly(
                [self.result() for _ in range(self.randint(0, 5))], None
            ),
        }

    def annotation(self):
        return {
            "url": self.url() or "niet opgeslagen",
            "annotator": self.pick("abc"),
            "ill": self.pick([True, False, None]),
            "author_age": self.mostly(
                self.randint(15, 70), None, 0, 9, 10, 100, 101, 999, share=0.3
            ),
        }

    def export_row(self, file_name, row_no):
        url = f"https://x.example/a/status/{self.post_id()}"
        invalid_dates = ("2018-02-30 10:00:00", "2018-01-01 24:00:00")
        edge_case_dates = (
            *invalid_dates,
            "2018-1-1 10:00:00",
            " 2018-01-01 10:00:00",
            "",
            None,
        )
        edge_case_urls = (
            f"{url}?s=1",
            f"/status/x{url}",
            f"/status/{2**63}",
            f"/status/00{FIRST_ID}",
            "",
            None,
        )
        fields = {
            "datum": self.mostly(
                f"{self.time():%Y-%m-%d %H:%M:%S}",
                *edge_case_dates,
                "2018-01-01 10:00:00\n",
                share=0.3,
            ),
            "url": self.mostly(url, *edge_case_urls, share=0.25),
            "type": self.pick(["post", "comment", "", None]),
            "auteur": self.pick(NAMES),
            "bericht_tekst": self.text(),
            "bereik": self.pick(["1", ";", None]),
        }
        return {"file_name": file_name, "row_no": row_no} | self.mostly(
            fields, {}, share=0.03
        )

    def status(self, index):
        created_at = f"{self.time():%a %b %d %H:%M:%S} {self.pick(['+0000', '+0100', '-0530'])} 2018"
        edge_case_dates = (
            "Xyz Jan 08 00:00:00 +0000 2018",
            "Mon Feb 30 10:00:00 +0000 2018",
            "zojuist",
            f"{created_at} ",
            None,
        )
        point = [
            self.pick([4.3, 4.9, 6.5]) + self.random() / 5,
            self.pick([51.5, 52.4]) + self.random() / 5,
        ]
        handle = self.pick([self.pick(NAMES), f"Schakel{index % 9}"])
        in_mention_chain = (handle or "").startswith("Schakel")
        return {
            "id": FIRST_ID + 1000 + index if in_mention_chain else self.post_id(),
            "received_at": START + timedelta(minutes=index),
            "created_at": self.mostly(created_at, *edge_case_dates),
            "text": (
                f"@schakel{index % 9 + 1} ziek"
                if in_mention_chain and index % 9 != 5
                else self.text()
            ),
            "lang": self.mostly("nl", "NL", "nl-BE", "en", None),
            "author": self.mostly(
                {"name": self.pick(NAMES), "screen_name": handle}, None, share=0.05
            ),
            "coordinates": (
                None
                if in_mention_chain
                else {"coordinates": self.mostly(point, *POINTS, [], None, share=0.45)}
            ),
            "place": self.mostly(
                {"name": "x", "bounding_box": {"coordinates": self.pick(RINGS)}},
                {},
                None,
            ),
        }

    def damaged(self, document, share):
        """Return a copy of the document with random keys dropped or set to a value of another type."""
        retained_fields = {
            key: value for key, value in document.items() if self.random() > share / 2
        }
        return {
            key: self.mostly(value, *JSON_VALUES, share=share)
            for key, value in retained_fields.items()
        }

    def line(self, document):
        line = json.dumps(document, ensure_ascii=self.random() < 0.5)
        corrupted = (
            line[:-1],
            line[:25],
            f"{line} x",
            line * 2,
            f"[{line}]",
            line[:-1] + ",}",
            f" {line}\t",
        )
        return self.mostly(line, *corrupted, *MALFORMED_LINES, share=0.15)

    def post_line(self):
        millis = int(self.time().timestamp() * 1000)
        post = {
            "quoted": {
                "id": 1,
                "text": "genest",
                "lang": "nl",
                "user": {"name": "genest"},
            },
            "id": self.post_id(),
            "text": self.text(),
            "user": self.damaged({"name": self.pick(NAMES), "lang": "nl"}, 0.06),
            "lang": self.mostly(
                "nl", "NL", "nl-BE", "EN", "und", " nl", "NL-be", share=0.3
            ),
            "timestamp_ms": self.mostly(
                str(millis), millis, "0", "9" * 14, "9" * 15, "+1", "١٢", "12\n"
            ),
        }
        line = self.line(self.damaged(post, 0.06))
        return self.mostly(
            line, line[:-1] + ', "lang": 5}', '{"text": 5, ' + line[1:], share=0.06
        )

    def dump_line(self):
        message, time = self.analysed(), self.time()
        dates = (
            *(
                {"$date": int(time.timestamp() * 1000)},
                {"$date": f"{time:%Y-%m-%dT%H:%M:%S}.090+0100"},
            ),
            *(
                {"$date": f"{time:%Y-%m-%dT%H:%M:%S}Z"},
                f"{time:%Y-%m-%d %H:%M:%S}",
                {"$date": "2018-01-01T10:00:00"},
            ),
            *({"$date": 2**62}, {"$date": "1515000000000"}, "2018-01-01T10:00:00Z"),
        )
        metadata = {
            "date": self.pick(dates),
            "url": self.pick(
                [
                    self.post_id(),
                    {"$numberLong": str(self.post_id())},
                    {"$numberLong": 5},
                    self.url(),
                ]
            ),
            "type": self.pick(["post", "comment", "Comment"]),
            "source": "twitter",
            "source_import": "first",
            "message_words": self.choices(WORDS, k=self.randint(0, 3)),
        }
        entry = {
            "id": "r1",
            "score": self.pick([self.random(), 1e-7, 1]),
            "scored_words": ["ziek"],
        }
        document = {
            "_id": self.pick(
                [
                    {"$oid": PSEUDONYMS[1]},
                    {"$oid": PSEUDONYMS[2]},
                    PSEUDONYMS[3],
                    {"$oid": 5},
                ]
            ),
            "metadata": self.damaged(metadata, 0.08),
            "author": message["author"],
            "message": message["message"],
            "reports": [
                self.mostly(self.damaged(entry, 0.15), *JSON_VALUES)
                for _ in range(self.randint(0, 3))
            ],
        }
        return self.line(self.damaged(document, 0.05))

    def report_line(self):
        report_id = f"r{self.randrange(90)}"
        definition = {
            "_id": self.pick([report_id, {"$oid": report_id}]),
            "name": self.pick(["Weer", "weer", *(f"Nieuw {i}" for i in range(60))]),
            "enabled": self.random() < 0.5,
            "type": self.pick(["nlp", None]),
            self.pick(["mode", "Mode"]): "sentiment",
            "parameters": self.choices(WORDS, k=self.randint(0, 2)),
        }
        line = self.line(
            self.damaged(
                {key: definition[key] for key in self.sample(list(definition), 5)}, 0.06
            )
        )
        return self.mostly(
            line, line[:-1] + ', "enabled": null}', '{"name": 5, ' + line[1:]
        )

    def page(self, index):
        vocabulary = [
            f"{prefix}{suffix}"
            for prefix in "bdfgklmnprstvwz"
            for suffix in ("aar", "ëen", "oot", "ijs")
        ]
        page_words = ["de", "het", *self.sample(vocabulary, 5)]
        body = " ".join(
            self.mostly(self.pick(page_words), *MARKUP)
            for _ in range(self.randint(48, 90))
        )
        return {
            "id": index * 11,
            "title": f"<Pagina> & {index}",
            "ns": self.mostly(0, 14, share=0.04),
            "redirect": self.mostly(None, "Elders", "", share=0.04),
            "revision": self.mostly(
                {"text": body}, None, {"text": None}, {"text": ""}, share=0.04
            ),
        }
