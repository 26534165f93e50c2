"""Exact BPE encoding by dynamic programming over prefixes, and BPE decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text alone yields the same two tokens. Each prefix of a word therefore
has exactly one possible last token, and no merges need to be replayed.
"""

import json
import math
import re
from collections.abc import Callable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from postlens.llm.batches import (
    SliceFunction,
    map_slices,
    int_list_array,
    list_array,
    sizes_to_offsets,
    to_python_values,
    slice_by_size,
    struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from postlens.llm.pieces import (
    LOWER_CASE_WORDS,
    PLAIN_LETTER,
    SYMBOL_OF_BYTE,
    to_byte_level_symbols,
    merge_by_mask,
    is_literal,
    pack_ids,
    read_tokenizer,
    broadcast_encoder,
    detect_tokenizer_style,
    unpack_ids,
)
from postlens.operators.frames import with_column_computed_once

_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in SYMBOL_OF_BYTE.items()}
# For models with an end-of-word suffix, a word's last symbol is made distinct by adding this code point offset.
_WORD_END_SHIFT = 0x200
_PLAIN_WORD_PATTERN = rf"^[ \n]*{PLAIN_LETTER}+$"
_PAIR_CACHE_SIZE = 2**18
_SLICE_BYTES, _IDS_AT_ONCE = 2**22, 2**17


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    output: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add the token IDs of each full text, matching the `tokenizers` library without adding special tokens.

    `output` is an `array<int>`, or a binary value of little-endian 32-bit integers if `packed` is set.
    It replaces any column of that name; other columns pass through. Null or empty texts yield no IDs.
    Runtime is linear in text length, even for a single long word. Rows are encoded without a shuffle,
    duplicates are preserved, and empty input yields an empty DataFrame.
    """
    get_encoder = _broadcast_encoder(docs, tokenizer_path)

    def make_slice_fn() -> SliceFunction:
        return (
            (lambda texts: pack_ids(get_encoder()(texts))) if packed else get_encoder()
        )

    ids = map_slices(
        to_valid_utf8(text),
        make_slice_fn,
        "binary" if packed else "array<int>",
        _SLICE_BYTES,
    )
    return with_column_computed_once(docs, output, ids)


def bpe_decode(
    docs: DataFrame,
    tokenizer_path: str,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode packed or unpacked token IDs to text, matching the `tokenizers` library with special tokens kept.

    If the tokenizer has no decoder, tokens are joined with spaces. Null or empty input yields an empty string,
    and null or unknown IDs are skipped. `output` replaces any column of that name; all rows are preserved.
    """
    return with_column_computed_once(
        docs,
        output,
        map_slices(col(ids), _broadcast_decoder(docs, tokenizer_path), "string"),
    )


def bpe_encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add packed `token_ids` and `decoded`, like `bpe_encode` then `bpe_decode` but with half the Python workers."""
    get_encoder = _broadcast_encoder(docs, tokenizer_path)
    get_decoder = _broadcast_decoder(docs, tokenizer_path)

    def round_trip(decode: SliceFunction, texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        decoded = pa.concat_arrays(
            [decode(ids[chunk]) for chunk in slice_by_size(ids, _IDS_AT_ONCE)]
        )
        return struct_array(token_ids=pack_ids(ids), decoded=decoded)

    return_type = "struct<token_ids: binary, decoded: string>"
    return with_struct_fields(
        docs,
        map_slices(
            to_valid_utf8("text"),
            lambda: partial(round_trip, get_decoder()),
            return_type,
            _SLICE_BYTES,
        ),
    )


class PrefixEncoder:
    """Encodes individual words, given as byte-level symbols, using the merges of a BPE model."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        self._end_mark = model.get("end_of_word_suffix")
        symbols_by_id = {vocabulary[symbol]: symbol for symbol in _BYTE_OF_SYMBOL}
        if self._end_mark:
            symbols_by_id |= {
                vocabulary[symbol + self._end_mark]: _mark_word_end(symbol)
                for symbol in _BYTE_OF_SYMBOL
            }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origin = dict.fromkeys(symbols_by_id, (-1, -1, -1))
        for rank, pair in enumerate(_parse_merges(model)):
            left = vocabulary[pair[0]]
            right = vocabulary[pair[1]]
            merged = vocabulary["".join(pair)]
            # Skip unreachable merges, where an earlier merge would cross the boundary between the two tokens.
            if (
                left in symbols_by_id
                and right in symbols_by_id
                and self._test_pair(left, right)
            ):
                symbols_by_id[merged] = symbols_by_id[left] + symbols_by_id[right]
                self._ranks[left, right] = rank
                self._origin[merged] = (rank, left, right)
        self._sizes = {
            token_id: len(symbols) for token_id, symbols in symbols_by_id.items()
        }
        self._suffixes = ahocorasick.Automaton()
        for token_id, symbols in symbols_by_id.items():
            self._suffixes.add_word(symbols, (token_id, len(symbols)))
        self._suffixes.make_automaton()
        self._verdicts: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Return the token IDs of a non-empty word."""
        symbols = word[:-1] + _mark_word_end(word[-1]) if self._end_mark else word
        pair_cache = self._verdicts
        sizes = self._sizes
        last_tokens = []
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        resolved_end = -1
        # For each prefix in order, the automaton yields the tokens that are suffixes of it.
        for end, (token_id, size) in self._suffixes.iter(symbols):
            if end == resolved_end:
                continue
            if size <= end:
                pair_key = last_tokens[end - size] << 32 | token_id
                compatible = pair_cache.get(pair_key)
                if compatible is None:
                    compatible = pair_cache[pair_key] = self._test_pair(
                        last_tokens[end - size], token_id
                    )
                if not compatible:
                    continue
            last_tokens.append(token_id)
            resolved_end = end
        ids = []
        while resolved_end >= 0:
            ids.append(last_tokens[resolved_end])
            resolved_end -= sizes[last_tokens[resolved_end]]
        return ids[::-1]

    def _test_pair(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Undoes the merges at their boundary, latest first, and checks that no merge across it would apply earlier.
        """
        left_rank_limit = right_rank_limit = math.inf
        while True:
            cross_rank = self._ranks.get((left, right), math.inf)
            # When ranks are equal, the leftmost merge applies first.
            if cross_rank < left_rank_limit and cross_rank <= right_rank_limit:
                return False
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, left_rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, right_rank_limit = right_inner, right_rank
            else:
                return True


class _TextEncoder:
    """Splits text into added tokens and words, and encodes the words with a `PrefixEncoder`."""

    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        # Word boundaries depend on Unicode tables, so delegate only that step to the library, with an empty vocabulary.
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        splitter = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = (
            splitter.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._added = _get_added_tokens(config)
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._encode_word = PrefixEncoder(config["model"]).encode
        self._lowers_words = detect_tokenizer_style(config) == LOWER_CASE_WORDS

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text. Plain single-word texts are normalized in bulk and sorted for locality."""
        is_plain = (
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._lowers_words
        )
        words = pc.utf8_lower(pc.ascii_ltrim_whitespace(texts.filter(is_plain)))
        unique_words = words.unique().sort()
        plain_ids = int_list_array(
            [
                self._encode_word(to_byte_level_symbols(word.encode()))
                for word in to_python_values(unique_words)
            ]
        )
        other_ids = int_list_array(
            [
                self._encode_text(text)
                for text in to_python_values(texts.filter(~is_plain))
            ]
        )
        return merge_by_mask(
            is_plain, plain_ids.take(pc.index_in(words, unique_words)), other_ids
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._encode_word(word)
        return ids


def _broadcast_encoder(docs: DataFrame, path: str) -> Callable[[], SliceFunction]:
    return broadcast_encoder(
        docs.sparkSession,
        _read_bpe(path),
        lambda config_json: _TextEncoder(config_json).encode,
    )


def _broadcast_decoder(docs: DataFrame, path: str) -> Callable[[], SliceFunction]:
    config = _read_bpe(path)
    decoder_type = (config["decoder"] or {}).get("type")
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"The {decoder_type} decoder of {path} is not supported.")
    tokens_by_id = {
        token_id: token
        for token, token_id in (
            config["model"]["vocab"] | _get_added_tokens(config)
        ).items()
    }
    bytes_by_id = {
        token_id: _token_bytes(token) if decoder_type else token.encode()
        for token_id, token in tokens_by_id.items()
    }
    tokens_bc = docs.sparkSession.sparkContext.broadcast(
        [bytes_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 2)]
    )
    return lambda: partial(
        _decode,
        spellings=pa.array(tokens_bc.value, pa.binary()),
        byte_level=bool(decoder_type),
    )


def _read_bpe(path: str) -> dict:
    config = read_tokenizer(path)
    model = config["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        model["type"] != "BPE"
        or has_unsupported_options
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    if not all(map(is_literal, config["added_tokens"])):
        raise ValueError(
            f"{path} has added tokens that match more or less than their own text."
        )
    merge_ranks = {
        "".join(pair): rank for rank, pair in enumerate(_parse_merges(model))
    }
    if any(
        merge_ranks.get(token, -1) > rank
        for rank, pair in enumerate(_parse_merges(model))
        for token in pair
    ):
        raise ValueError(f"{path} merges a token before the merge that makes it.")
    return config


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _get_added_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _mark_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_SHIFT)


def _token_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_OF_SYMBOL.get, token))
        if _BYTE_OF_SYMBOL.keys() >= set(token)
        else token.encode()
    )


def _decode(id_lists: pa.Array, spellings: pa.Array, byte_level: bool) -> pa.Array:
    """Decode ID lists to text. `spellings` maps IDs to token bytes and ends with a null sentinel for unknown IDs."""
    id_lists = id_lists if pa.types.is_list(id_lists.type) else unpack_ids(id_lists)
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    unknown_id = len(spellings) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = spellings.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    joined = pc.binary_join(list_array(offsets, tokens), b"" if byte_level else b" ")
    if byte_level:
        return pa.array(
            [text.decode(errors="replace") for text in to_python_values(joined)],
            pa.string(),
        )
    return joined.cast(pa.string())
