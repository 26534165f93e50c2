"""Test token shards for exact round trips, Zstandard seekable format compliance and corruption detection."""

import io
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from postlens.llm import pieces
from postlens.llm.batches import int_list_array
from postlens.llm.storage import read_manifest
from postlens.llm.token_shards import read_token_shards, write_token_shards
from tests.helpers import create_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_token_boundary_texts,
    generate_text,
)


@pytest.fixture(scope="module")
def path():
    return pieces.resolve_tokenizer_path("byte_bpe_50k.json")


def encode_with_end_token(path, texts, end_id=2):
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_over_many_shards(spark, path, tmp_path, as_if_huge, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        *generate_token_boundary_texts(200),
    ]
    folder = str(tmp_path / "shards [1] %20")
    write_token_shards(
        documents(spark, texts).repartition(2), folder, path, end_id, shard_bytes=1000
    )
    id_lists = encode_with_end_token(path, texts, end_id)
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for doc_id, (ids, start) in enumerate(zip(id_lists, starts))
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(read_token_shards(spark, folder))
    ] == expected
    assert read_manifest(spark, folder).count() > 10
    subset_df = read_token_shards(spark, folder, [150, 7, 7, -1, None])
    assert [tuple(row.values()) for row in collect_sorted_by_id(subset_df)] == [
        expected[7],
        expected[150],
    ]


def test_writes_rows_with_duplicate_and_null_ids(spark, path, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": "same", "start": "mine"}
        for doc_id in (None, 5, -3, 5)
    ]
    write_token_shards(
        create_df(spark, rows, "doc_id bigint, text string, start string"),
        str(tmp_path),
        path,
        2,
    )
    result_df = read_token_shards(spark, str(tmp_path)).orderBy("start")
    assert [(row.doc_id, row.start) for row in result_df.collect()] == [
        (-3, 0),
        (5, 2),
        (5, 4),
        (None, 6),
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, path, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), path, 2)
    assert collect_rows(read_token_shards(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["again"]), str(tmp_path), path, 2)


def test_seekable_format_and_corruption_detection(spark, path, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(3)]
    write_token_shards(documents(spark, texts).coalesce(1), str(tmp_path), path, 2)
    [shard] = tmp_path.glob("*.zst")
    shard_data = shard.read_bytes()
    payloads = [
        np.array(ids, "<u2").tobytes() for ids in encode_with_end_token(path, texts)
    ]
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(shard_data), read_across_frames=True
    )
    assert reader.read() == b"".join(payloads)
    assert struct.unpack("<IBI", shard_data[-9:]) == (4, 0x80, 0x8F92EAB1)
    seek_table = list(struct.iter_unpack("<III", shard_data[-9 - 48 : -9]))
    for (_, size, checksum), payload in zip(seek_table, [*payloads, b""]):
        assert (size, checksum) == (
            len(payload),
            xxhash.xxh64_intdigest(payload) % 2**32,
        )

    # Flip a bit to corrupt the first frame, and add an orphaned file from a failed task attempt.
    offset = seek_table[0][0] - 1
    shard.write_bytes(
        shard_data[:offset] + bytes([shard_data[offset] ^ 1]) + shard_data[offset + 1 :]
    )
    (tmp_path / "part-lost.tokens.zst").write_bytes(shard_data)
    intact_rows = collect_sorted_by_id(read_token_shards(spark, str(tmp_path), [1, 2]))
    assert [row["token_ids"] for row in intact_rows] == encode_with_end_token(
        path, texts[1:]
    )
    with pytest.raises(PythonException, match=f"{shard.name}: frame 0 is damaged"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_piece_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 500)
    encode = pieces.PieceEncoder(
        pieces.KEEPS_BYTES,
        lambda uncached_pieces: int_list_array(
            [*map(str.encode, uncached_pieces.to_pylist())]
        ),
    )
    for text in (generate_text(seed, 50) for seed in range(20)):
        assert encode(pa.array(["", text])).to_pylist() == [[], list(text.encode())]
