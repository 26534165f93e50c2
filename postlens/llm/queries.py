"""Queries that run each corpus operator on a full table of a data folder and return a compact result for auditing.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `conversations` (conv_id, turn, role, text), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from postlens.llm import chat, credentials, toxicity
from postlens.llm.batches import arrow_schema, iter_rows, to_record_batches
from postlens.llm.bpe import bpe_encode_and_decode
from postlens.llm.decontamination import find_contamination
from postlens.llm.language import identify_languages, train_language_model
from postlens.llm.near_duplicates import near_duplicate_groups
from postlens.llm.neighbours import nearest_neighbours
from postlens.llm.pieces import resolve_tokenizer_path
from postlens.llm.token_shards import read_token_shards, write_token_shards
from postlens.llm.web_archives import read_indexes, read_records, write_web_archives
from postlens.session import new_temp_path
from postlens.sources.files import escape_glob
from postlens.sources.tables import repartition_small_table, get_table_path

SHARD_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
WORD_TOKENIZER = "word_bpe_49k.json"
_CHAT_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "n_violations bigint, ends_well boolean"
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with the schema of its files. If `spread` is set, repartition a small table to use all cores."""
    df = spark.read.parquet(escape_glob(get_table_path(folder, name)))
    return repartition_small_table(df, folder, name) if spread else df


def train_classifier_chain(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a classifier chain on the two categories in `labels`: first `low_quality`, then `toxic`."""
    labels = read_corpus_table(spark, folder, "labels").withColumn(
        "low_quality", 1 - col("quality")
    )
    return toxicity.train_toxicity_model(docs, labels, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's `toxic` flag and the probability of each category."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    scored = toxicity.score_toxicity(docs, train_classifier_chain(spark, docs, sf_dir))
    return scored.select(
        "doc_id",
        (col("p_toxic") >= toxicity.THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_low_quality",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents", spread=True)
    )


def audit_chat_format(
    turns: DataFrame, template: chat.ChatTemplate = chat.DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """Format conversations, parse the output back, and return digests of each one's turns and loss-span text.

    Single-part conversations are hashed before the shuffle, so only the text of multi-part conversations
    is shuffled again. Their parts are hashed incrementally, so a full conversation is never held in memory.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return to_record_batches(
            (_digest_parts(parts) for _, parts in conversations), batch_schema
        )

    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {_CHAT_AUDIT_SCHEMA}"
    batch_schema = arrow_schema(schema)
    formatted = col("formatted")
    loss_texts = transform(
        "loss_spans",
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    parsed = chat.parse_turns(formatted, template)
    lines = transform(
        parsed, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    round_trip_cols = {
        "lines": lines,
        "trained": template.unescape(array_join(loss_texts, "")),
    }
    is_single_part = (col("first_position") == 0) & isnotnull("ends_well")
    digest_inputs = {"turns": array_join("lines", ""), "loss": col("trained")}
    parts = (
        chat.format_conversations(turns, template)
        .withColumns(round_trip_cols)
        .select(
            "conv_id",
            "first_position",
            "ends_well",
            size("lines").alias("n_turns"),
            length("trained").alias("loss_chars"),
            length(formatted).alias("formatted_chars"),
            size("violations").alias("n_violations"),
            *(
                when(is_single_part, sha2(text, 256)).alias(f"{name}_sha256")
                for name, text in digest_inputs.items()
            ),
            *(
                when(~is_single_part, text).alias(name)
                for name, text in digest_inputs.items()
            ),
        )
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_position")
        .mapInArrow(audit_partition, schema)
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format every conversation as training text, with its loss spans and any turn-order violations."""
    return chat.format_conversations(read_corpus_table(spark, sf_dir, "conversations"))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to seekable token shards, then read back each one's offset, token count and checksum."""
    folder = new_temp_path(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, sf_dir, "documents"),
        folder,
        resolve_tokenizer_path(SHARD_TOKENIZER),
        END_ID,
    )
    tokenized_docs = read_token_shards(spark, folder, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and its longest match with each benchmark item."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    item_ids = sort_array(col("matches.item_id").cast("array<string>"))
    return find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("matches").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("matches").alias("matches"),
    )


def add_bpe_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each text's packed `token_ids`, its token count, and digests of the ids and the decoded text."""
    decoded = bpe_encode_and_decode(docs, tokenizer_path)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return decoded.withColumns(
        {"n_tokens": expr("length(token_ids) div 4"), **digests}
    ).drop("decoded")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    with_digests = add_bpe_digests(
        read_corpus_table(spark, sf_dir, "documents", spread=True),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    return with_digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and marking the rest `held_out` to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True).withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", to_json("spans").alias("spans")
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts by kind, a digest of those spans, and all reported spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return credentials.find_secrets(
        read_corpus_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.HIGH_CONFIDENCE_KINDS
        ),
        sha2(
            format_spans(filter_by_kind(*credentials.HIGH_CONFIDENCE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def web_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, with duplicates as revisit records, and read every record back via the index."""
    archives = write_web_archives(
        read_corpus_table(spark, sf_dir, "pages"), new_temp_path(spark, "web-archives")
    )
    records = read_records(read_indexes(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def _digest_parts(parts: Iterator[dict]) -> dict:
    digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
    )
    for part in parts:
        if part["turns_sha256"]:
            return part
        for name, digest in digests.items():
            digest.update(part[name].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return (
        part
        | totals
        | {f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()}
    )
