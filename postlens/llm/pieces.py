"""Cached tokenization that encodes each distinct piece of text once per worker.

A BPE tokenizer never merges across certain boundaries, such as the end of a word before a space. Texts
are split into pieces at those boundaries, so most pieces are cache hits and only need an id lookup.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from postlens.llm.batches import to_binary_array, flatten_bytes, list_array

PIECE_SLICE_BYTES = 2**23
_REMEMBERED_BYTES = 2**25

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_OF_BYTE = {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Latin-1 letters, which are classified the same way in every Unicode version.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"

# The two normalizer and pre-tokenizer configurations for which `find_split_points` is known to be safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_ONE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
KEEPS_BYTES = "keeps every byte"
LOWER_CASE_WORDS = "lower-case words"
_STYLES = {
    KEEPS_BYTES: (None, _BYTE_LEVEL | {"use_regex": True}),
    LOWER_CASE_WORDS: (
        {
            "type": "Sequence",
            "normalizers": [{"type": "NFC"}, _ONE_SPACE, {"type": "Lowercase"}],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> dict:
    """Read a tokenizer definition from a `tokenizers` JSON file, with truncation and padding disabled."""
    return json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def is_literal(added_token: dict) -> bool:
    """Return whether an added token matches exactly its own text, regardless of context."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def detect_tokenizer_style(definition: dict) -> str | None:
    """Return the tokenizer's pre-tokenization style, or None if no safe split points are known for it."""
    if any(
        not is_literal(token) or re.search(r"[\s,.]", token["content"])
        for token in definition["added_tokens"]
    ):
        return None
    steps = definition["normalizer"], definition["pre_tokenizer"]
    return next(
        (style for style, style_steps in _STYLES.items() if steps == style_steps), None
    )


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the offsets in UTF-8 `data` at which text can safely be split.

    Splits are allowed before whitespace that follows a visible character, before a comma or period that
    follows a letter, and after a single newline that is followed by a letter.
    """
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # No character from U+00C0 to U+07FF is whitespace.
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    after_letter = ((previous >= ord("a")) & (previous <= ord("z"))) | (
        (lead == 0xC3) & (previous | 0x20 != "÷".encode()[1])
    )
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = (after_visible & is_space) | (after_letter & is_punctuation)
    newlines = np.flatnonzero(is_split[1:-2] & (previous == ord("\n")))
    is_split[newlines + 2] = (current[newlines] == 0xC3) | (
        (current[newlines] | 0x20) - ord("a") < 26
    )
    return is_split


def to_byte_level_symbols(text: bytes) -> str:
    """Convert bytes to the symbols that represent them in a byte-level vocabulary."""
    return text.decode("latin-1").translate(SYMBOL_OF_BYTE)


def merge_by_mask(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays split by `mask` back into their original order, taking from `first` where it is true."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def pack_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of ids into a binary value of little-endian unsigned 32-bit integers."""
    return to_binary_array(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    ).cast(pa.binary())


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack the output of `pack_ids` into lists of ids. Nulls become empty lists."""
    data, offsets = flatten_bytes(packed.fill_null(b""))
    return list_array(offsets // 4, data.view("<u4"))


class PieceEncoder:
    """Encodes texts as lists of token ids, calling `encode_pieces` only on cache misses.

    If the tokenizer has no known `style`, each text is treated as a single piece.
    """

    def __init__(
        self, style: str | None, encode_pieces: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._style = style
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_split = (
            find_split_points(data) if self._style else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        ids = self._look_up(to_binary_array(data, split_offsets))
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
            ids.values,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        cached_pieces = self._pieces
        cached_ids = self._ids
        if cached_pieces.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            cached_pieces, cached_ids = (
                cached_pieces[: len(cached_pieces) // 2],
                cached_ids[: len(cached_pieces) // 2],
            )
        dict_encoded = pieces.dictionary_encode()
        # Build the hash table on this slice's distinct pieces, the smaller side, and probe it with the cache.
        cache_indices = np.full(len(dict_encoded.dictionary) + 1, -1)
        cache_indices[
            pc.index_in(cached_pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(cached_pieces))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cached_pieces) + np.arange(len(misses))
        new_pieces = dict_encoded.dictionary.take(misses)
        new_ids = self._encode_pieces(new_pieces.cast(pa.large_string()))
        self._pieces, self._ids = pa.concat_arrays(
            [cached_pieces, new_pieces]
        ), pa.concat_arrays([cached_ids, new_ids])
        return self._ids.take(cache_indices[:-1]).take(dict_encoded.indices)


def broadcast_encoder(
    spark: SparkSession,
    definition: dict,
    load_encode_fn: Callable[[str], Callable[[pa.Array], pa.Array]],
) -> Callable[[], PieceEncoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get their worker's encoder.

    `load_encode_fn` builds the encoder's `encode_pieces` from the definition as JSON. A Python worker
    reuses broadcast values across the tasks of a job. The encoder is stored in that value, so it is
    loaded once per worker and its cache does not depend on task size.
    """
    broadcast = spark.sparkContext.broadcast({"definition": json.dumps(definition)})
    style = detect_tokenizer_style(definition)

    def get_encoder() -> PieceEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = PieceEncoder(
                style, load_encode_fn(broadcast.value["definition"])
            )
        return broadcast.value["encoder"]

    return get_encoder
