"""Corpus preprocessing: filter toxic documents, deduplicate, decontaminate, redact secrets, then tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the auxiliary tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from postlens.llm.credentials import redact_secrets
from postlens.llm.decontamination import decontaminate
from postlens.llm.near_duplicates import drop_near_duplicates
from postlens.llm.pieces import resolve_tokenizer_path
from postlens.llm.queries import (
    WORD_TOKENIZER,
    add_bpe_digests,
    train_classifier_chain,
    read_corpus_table,
)
from postlens.llm.toxicity import drop_toxic
from postlens.session import materialise


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the documents listed in `labels`, then drop all documents predicted toxic."""
    return drop_toxic(docs, train_classifier_chain(spark, docs, sf_dir), ["toxic"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` where the text changed. No documents are dropped."""
    redacted = redact_secrets(docs.select("text", struct("*").alias("row")))
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted.select(inline(array(row)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with packed `token_ids`, the token count, and digests of the ids and the decoded text."""
    return add_bpe_digests(docs, resolve_tokenizer_path(WORD_TOKENIZER)).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", hide_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
