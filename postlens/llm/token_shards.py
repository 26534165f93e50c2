"""Write a corpus as compressed token id shards in document order, with random access by document id."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from postlens.llm import storage
from postlens.llm.batches import (
    arrow_schema,
    iter_rows,
    int_list_array,
    list_array,
    sizes_to_offsets,
    to_python_values,
    chunk_by_size,
    slice_by_size,
    to_valid_utf8,
)
from postlens.llm.pieces import (
    KEEPS_BYTES,
    PIECE_SLICE_BYTES,
    PLAIN_LETTER,
    SYMBOL_OF_BYTE,
    to_byte_level_symbols,
    merge_by_mask,
    pack_ids,
    read_tokenizer,
    broadcast_encoder,
    detect_tokenizer_style,
)
from postlens.llm.seekable import ShardReader, ShardWriter

_SHARD_SCHEMA = "task int, number int, file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
_TOKENS_PER_BATCH = 2**20
_WORDS_PER_RUN = 64


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 2**27,
    level: int = 1,
) -> None:
    """Tokenize each `text`, append `eos_id`, and write the token ids to a new folder in `doc_id` order.

    Documents are range-partitioned and sorted, and each task streams its partition into shards of about
    `shard_bytes`. Token ids take two bytes if they all fit, otherwise four. The manifest lists each shard
    with its `doc_id` range and `start`, its token offset in the whole corpus.

    A null or empty text yields only `eos_id`, and texts are never truncated. Rows are not deduplicated:
    ties on `doc_id` are ordered by text hash, and null ids sort last. Other columns are ignored. Empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    config = read_tokenizer(tokenizer_path)
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab()
    bytes_per_token = 2 if max(eos_id, *vocabulary.values()) < 2**16 else 4
    eos_bytes = eos_id.to_bytes(bytes_per_token, "little")
    separator_id = (
        _separator_id(config) if detect_tokenizer_style(config) == KEEPS_BYTES else None
    )
    get_encoder = broadcast_encoder(
        spark,
        config,
        lambda config_json: partial(
            _encode_pieces, Tokenizer.from_str(config_json), separator_id
        ),
    )
    folder_uri = storage.create_output_folder(spark, folder)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"], PIECE_SLICE_BYTES):
                token_lists = get_encoder()(batch["text"][chunk])
                token_ids = token_lists.values.to_numpy().astype(f"<u{bytes_per_token}")
                offsets = token_lists.offsets.to_numpy().tolist()
                for doc_id, start, end in zip(
                    batch["doc_id"][chunk].to_pylist(), offsets, offsets[1:]
                ):
                    yield doc_id, token_ids[start:end].tobytes() + eos_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches)
        for shard_index, first_doc in enumerate(documents):
            shard = _write_shard(
                folder_uri,
                chain([first_doc], documents),
                bytes_per_token,
                level,
                shard_bytes,
            )
            shard |= {"task": TaskContext.get().partitionId(), "number": shard_index}
            yield pa.RecordBatch.from_pylist([shard], shard_schema)

    shard_schema = arrow_schema(_SHARD_SCHEMA)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("tokens").over(Window.orderBy("task", "number")) - col(
        "tokens"
    )
    storage.write_manifest(
        shards_df.withColumn("start", start_offset).drop("task", "number"), folder
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `token_ids` for all documents, or only those in `doc_ids`.

    `start` is the document's token offset in the corpus. `token_ids` is an `array<int>`, or with
    `packed` a binary value of little-endian 32-bit integers. Shards are pruned by `doc_id` range, and
    only the frames of requested documents are decompressed. Unknown and duplicate ids in `doc_ids` are
    ignored. A frame checksum mismatch fails the job with an error that names the file.
    """
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    requested_ids = (
        None
        if doc_ids is None
        else np.array([doc_id for doc_id in doc_ids if doc_id is not None], np.int64)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            if (
                requested_ids is None
                or (
                    (requested_ids >= shard["first_id"])
                    & (requested_ids <= shard["last_id"])
                ).any()
            ):
                try:
                    yield from _read_shard(shard, requested_ids, packed)
                except ValueError as error:
                    raise ValueError(f"{shard['path']}: {error}") from error

    shards_df = storage.read_manifest(spark, folder)
    shards_df = (
        shards_df if requested_ids is None else shards_df.dropna(subset="first_id")
    )
    return shards_df.repartition(max(shards_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _separator_id(config: dict) -> int | None:
    """Return the NUL byte's token id, or None if joining words with NUL could change how they are tokenized."""
    model = config["model"]
    nul_symbol = SYMBOL_OF_BYTE[0]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        return None
    return (
        model["vocab"][nul_symbol]
        if [token for token in model["vocab"] if nul_symbol in token] == [nul_symbol]
        else None
    )


def _encode_pieces(
    tokenizer: Tokenizer, separator_id: int | None, pieces: pa.Array
) -> pa.Array:
    """Encode pieces to token ids. Plain words skip pre-tokenization and are batched, at a third of the cost."""
    if separator_id is None:
        return _encode_texts(tokenizer, to_python_values(pieces))
    is_plain = pc.match_substring_regex(pieces, f"^ ?{PLAIN_LETTER}+$").to_numpy(
        zero_copy_only=False
    )
    words = to_python_values(pieces.filter(is_plain).cast(pa.large_binary()))
    chunks = (
        words[start : start + _WORDS_PER_RUN]
        for start in range(0, len(words), _WORDS_PER_RUN)
    )
    token_ids = _encode_texts(
        Tokenizer(tokenizer.model),
        [to_byte_level_symbols(b"\0".join([*chunk, b""])) for chunk in chunks],
    ).values
    word_ends = np.flatnonzero(token_ids.to_numpy() == separator_id)
    encoded_words = list_array(
        np.append(0, word_ends - np.arange(len(word_ends))),
        np.delete(token_ids.to_numpy(), word_ends),
    )
    return merge_by_mask(
        is_plain,
        encoded_words,
        _encode_texts(tokenizer, to_python_values(pieces.filter(~is_plain))),
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    """Encode texts one at a time so that the tokenizer does not use more cores than Spark allocated to the task."""
    return int_list_array(
        [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
    )


def _write_shard(
    folder: str,
    documents: Iterator[tuple[int | None, bytes]],
    bytes_per_token: int,
    level: int,
    shard_bytes: int,
) -> dict:
    file_name = storage.unique_file_name(".tokens.zst")
    with storage.create(f"{folder}/{file_name}") as file:
        writer = ShardWriter(file, bytes_per_token, level)
        for doc_id, token_bytes in documents:
            writer.add(doc_id, token_bytes)
            if writer.size >= shard_bytes:
                break
        writer.finish()
    doc_ids = writer.doc_ids or [None]
    counts = {"documents": writer.documents, "tokens": writer.tokens}
    return {"file": file_name, "first_id": doc_ids[0], "last_id": doc_ids[-1]} | counts


def _read_shard(
    shard: dict, requested_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    with storage.open_random_access(shard["path"]) as file:
        reader = ShardReader(file)
        frames = (
            np.arange(reader.documents)
            if requested_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, requested_ids))
        )
        null_ids = pa.nulls(reader.documents - len(reader.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(reader.doc_ids), null_ids])
        token_counts = np.diff(reader.starts)[frames]
        for chunk in chunk_by_size(token_counts, _TOKENS_PER_BATCH):
            token_ids = list_array(
                sizes_to_offsets(token_counts[chunk]),
                np.concatenate(list(reader.read(frames[chunk])), dtype=np.int32),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(frames[chunk]),
                    "start": shard["start"] + reader.starts[frames[chunk]],
                    "n_tokens": token_counts[chunk],
                    "token_ids": pack_ids(token_ids) if packed else token_ids,
                }
            )
