"""Word segmentation by Unicode script."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

# Inclusive Unicode block ranges for each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}
_NO_LETTER = 0
_OTHER = len(SCRIPT_RANGES) + 1
_MARK = 255
SCRIPTS = _OTHER + 1


class ScriptWords(NamedTuple):
    """Dictionary-encoded lowercase words for a batch of texts; text `i` has words `offsets[i]:offsets[i + 1]`.

    Each word has a start position in its text and a dictionary code. The distinct word with code `c` has
    script `scripts[c]` and consists of the code points `letters[spellings[c]:spellings[c + 1]]`.
    """

    offsets: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    spellings: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with sentinel values for combining marks and non-letters."""
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    table[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = _MARK
    return table


def split_words_by_script(texts: pa.Array, script_table: np.ndarray) -> ScriptWords:
    """Split texts into runs of same-script letters, including their combining marks. Texts must not be null."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_offsets = sizes_to_offsets(pc.utf8_length(padded_texts).to_numpy())
    code_points = np.frombuffer(
        flatten_bytes(pc.utf8_lower(padded_texts))[0]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    scripts = script_table.take(code_points)
    marks = np.flatnonzero(scripts == _MARK)
    scripts[marks] = scripts[
        np.maximum.accumulate(np.where(np.diff(marks, prepend=-2) > 1, marks, 0)) - 1
    ]
    run_offsets = np.flatnonzero(scripts != np.roll(scripts, 1))
    word_runs = np.flatnonzero(scripts[run_offsets] != _NO_LETTER)
    words = (
        to_binary_array(code_points, run_offsets).take(word_runs).dictionary_encode()
    )
    letters, letter_offsets = flatten_bytes(words.dictionary)
    letters = letters.view("<u4")
    letter_offsets = letter_offsets // 4
    offsets = np.searchsorted(run_offsets[word_runs], text_offsets)
    starts = run_offsets[word_runs] - np.repeat(text_offsets[:-1], np.diff(offsets))
    return ScriptWords(
        offsets,
        starts,
        words.indices.to_numpy(),
        script_table[letters[letter_offsets[:-1]]],
        letters,
        letter_offsets,
    )
