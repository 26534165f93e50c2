"""Schemas for all record types, as Spark DDL strings.

A *message* is a post normalised to the common schema. A *report* defines an analysis, and a *result* is the
output of one report for one message. `arrival` is the ordering key for messages and can be any orderable type.
"""

_METADATA_FIELDS = "date timestamp, url string, type string, source string, source_import string, lang string"
METADATA = f"struct<{_METADATA_FIELDS}>"
TOKENISED_METADATA = f"struct<{_METADATA_FIELDS}, message_words array<string>>"
RESULT = "struct<id string, score double, scored_words array<string>, polarity double, subjectivity double>"
RESULTS = f"array<{RESULT}>"
PREDICTIONS = "struct<lon double, lat double, age double>"

ANALYSED_MESSAGE = (
    f"message string, author string, metadata {TOKENISED_METADATA}, reports {RESULTS}"
)
INCOMING_MESSAGE = f"arrival bigint, message string, author string, metadata {METADATA}"
DELIVERY = f"arrival bigint, {ANALYSED_MESSAGE}"
STORED_MESSAGE = f"_id string, {ANALYSED_MESSAGE}"

REPORT = "_id string, name string, enabled boolean, type string, mode string, parameters array<string>"
WORD_VECTOR = "word string, vector array<float>"
LEXICON_WORD = "lang string, word string, role string, polarity double, subjectivity double, intensity double"
GLOSSARY_WORD = "lang string, word string, english string"
ANNOTATION = "url string, annotator string, ill boolean, author_age int"

EXPORT_ROW = (
    "file_name string, row_no bigint, datum string, url string, type string, auteur string, "
    "bericht_tekst string, bereik string"
)
ARCHIVE_LINE = "file_name string, line_no bigint, line string"
DUMP_LINE = "line_id bigint, line string"
ACCOUNT = "struct<name string, screen_name string>"
LIVE_STATUS = (
    "id bigint, received_at timestamp, created_at string, text string, lang string, "
    f"author {ACCOUNT}, coordinates struct<coordinates array<double>>, "
    "place struct<name string, bounding_box struct<coordinates array<array<array<double>>>>>"
)
WIKI_PAGE = (
    "id bigint, title string, ns int, redirect string, revision struct<text string>"
)
ARTICLE = "id bigint, title string, words array<string>"
DICTIONARY_WORD = "word string, word_id bigint, articles bigint"
