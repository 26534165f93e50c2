"""Shared documents and helpers for the corpus tests. All texts are synthetic."""

import random

from tests.helpers import create_df, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Twice the same",
    "Twice the same",
    "It's they'LL   don't \n\n\n  stop , now.\n Next,line.\u00a0 wide\u3000 gap\x85 and\x1c more  ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>.<|ENDOFTEXT|> </w> a</w>",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 \u0301 Å ﬁn ×÷ ÿ µ ª 12³ ½ \u212a",
    "東京タワー 한국어 हिन्दी 😷👩‍👩‍👧 𝒜𝒷 \x00 \ufeff\ufffd",
    "a" * 3001,
    "=" * 257 + " " * 70 + "ab" * 400,
]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def collect_sorted_by_id(df, id_col="doc_id"):
    return sorted(
        collect_rows(df), key=lambda row: (row[id_col] is None, row[id_col] or 0)
    )


def generate_text(
    seed,
    num_words,
    syllables=("ba", "do", "ki", "lum", "ne", "or", "sta", "ve", "win", "zu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_token_boundary_texts(count):
    """Generate short strings of characters that tokenizers split on."""
    parts = [
        *"  \n\n\t.,'aZé1÷×",
        "'s",
        "'re",
        "\u00a0",
        "\u2003",
        "\u0301",
        "я",
        "東",
        "word",
        "<|endoftext|>",
    ]
    return ["".join(random.Random(seed).choices(parts, k=12)) for seed in range(count)]
