"""Read and write token id shards in the Zstandard seekable format, which any zstd tool can also decompress in full.

    one frame per document | catalogue (a skippable frame with the id width and document ids) | seek table

The seek table has one entry per frame: compressed size, uncompressed size and the low 32 bits of its XXH64.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from postlens.llm.batches import sizes_to_offsets
from postlens.llm.storage import read_ranges

# Magic numbers and struct layouts of the seekable format; the catalogue uses an unassigned skippable-frame magic.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_SKIPPABLE = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


class ShardWriter:
    """Appends documents to an open shard file. Documents without an id must be added last."""

    def __init__(self, file: pa.NativeFile, width: int, level: int) -> None:
        self._file, self._width = file, width
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._entries = bytearray()
        self.doc_ids: list[int] = []
        self.documents = self.tokens = self.size = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Write a document's token ids (little-endian, `width` bytes each) as a separate frame."""
        self._write_frame(self._compress(token_ids), token_ids)
        self.documents += 1
        self.tokens += len(token_ids) // self._width
        if doc_id is not None:
            self.doc_ids.append(doc_id)

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        self._write_frame(
            _pack_skippable_frame(
                _CATALOGUE_MAGIC,
                np.array([self._width, *self.doc_ids], "<i8").tobytes(),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, self.documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.size += len(frame) + struct.calcsize(_ENTRY)


class ShardReader:
    """Reads a shard's seek table and catalogue, then only the requested frames. Raises `ValueError` on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._sizes, uncompressed_sizes, self._checksums = _read_seek_table(file).T
        self._offsets = sizes_to_offsets(self._sizes)
        frame = file.read_at(int(self._sizes[-1]), int(self._offsets[-2]))
        catalogue = np.frombuffer(
            _unpack_skippable_frame(_CATALOGUE_MAGIC, frame), "<i8"
        )
        self._width = int(catalogue[0])
        self.doc_ids = catalogue[1:]
        self.documents = len(self._sizes) - 1
        self.starts = sizes_to_offsets(uncompressed_sizes) // self._width

    def read(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids of each requested frame. `frame_indices` must be in ascending order."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_ranges = zip(
            self._offsets[frame_indices].tolist(), self._sizes[frame_indices].tolist()
        )
        for frame_index, compressed in zip(
            frame_indices.tolist(), read_ranges(self._file, byte_ranges)
        ):
            try:
                uncompressed = decompress(compressed)
            except zstandard.ZstdError as error:
                raise ValueError(f"frame {frame_index} is damaged: {error}") from error
            if _checksum(uncompressed) != self._checksums[frame_index]:
                raise ValueError(
                    f"frame {frame_index} is damaged: its checksum differs"
                )
            yield np.frombuffer(uncompressed, f"<u{self._width}")


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    file_size = file.size()
    footer_size = struct.calcsize(_FOOTER)
    footer = file.read_at(footer_size, max(file_size - footer_size, 0)).rjust(
        footer_size, b"\0"
    )
    num_frames, flags, magic = struct.unpack(_FOOTER, footer)
    table_size = (
        struct.calcsize(_SKIPPABLE) + num_frames * struct.calcsize(_ENTRY) + footer_size
    )
    if (
        magic != _FOOTER_MAGIC
        or flags != _HAS_CHECKSUMS
        or not num_frames
        or table_size > file_size
    ):
        raise ValueError("the file does not end in a seek table with checksums")
    payload = _unpack_skippable_frame(
        _SEEK_TABLE_MAGIC, file.read_at(table_size, file_size - table_size)
    )
    entries = (
        np.frombuffer(payload[:-footer_size], "<u4").reshape(-1, 3).astype(np.int64)
    )
    if entries[:, 0].sum() != file_size - table_size:
        raise ValueError("the seek table does not add up to the size of the file")
    return entries


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload


def _unpack_skippable_frame(magic: int, frame: bytes) -> bytes:
    payload = frame[struct.calcsize(_SKIPPABLE) :]
    if not frame.startswith(struct.pack(_SKIPPABLE, magic, len(payload))):
        raise ValueError("the seek table or the catalogue is damaged")
    return payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
