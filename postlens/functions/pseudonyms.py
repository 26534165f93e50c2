"""Pseudonymisation of authors and mentions. Spark has no built-in BLAKE2b, so hashing runs in Arrow UDFs."""

import hashlib
import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, when

# A pseudonym is a BLAKE2b digest of this many bytes, personalised with the secret.
DIGEST_BYTES = 12
_MENTION = re.compile(r"@(\w+)")


def pseudonym(name: Column | str, secret: str) -> Column:
    """Hash a name to a 24-character hex pseudonym. Hashing is case-sensitive and preserves nulls."""
    personalisation = _derive_personalisation(secret)

    @arrow_udf("string")
    def hash_names(names: pa.Array) -> pa.Array:
        return _map_distinct(names, lambda value: _hash_name(value, personalisation))

    return hash_names(name)


def pseudonymise_mentions(text: Column | str, secret: str) -> Column:
    """Replace the name in each @mention with its pseudonym."""
    personalisation = _derive_personalisation(secret)

    @arrow_udf("string")
    def hash_mentions(texts: pa.Array) -> pa.Array:
        hash_mention = cache(lambda name: "@" + _hash_name(name, personalisation))
        return _map_distinct(
            texts,
            lambda value: _MENTION.sub(lambda match: hash_mention(match[1]), value),
        )

    text = col(text) if isinstance(text, str) else text
    # Only send texts that contain an '@' to the Python worker.
    return coalesce(hash_mentions(when(text.contains("@"), text)), text)


def _derive_personalisation(secret: str) -> bytes:
    personalisation = secret.encode()
    if not 0 < len(personalisation) <= hashlib.blake2b.PERSON_SIZE:
        raise ValueError(
            f"The secret must have 1 to {hashlib.blake2b.PERSON_SIZE} bytes."
        )
    return personalisation


def _hash_name(name: str, personalisation: bytes) -> str:
    return hashlib.blake2b(
        name.encode(), digest_size=DIGEST_BYTES, person=personalisation
    ).hexdigest()


def _map_distinct(values: pa.Array, func: Callable[[str], str]) -> pa.Array:
    encoded = values.dictionary_encode()
    mapped = pa.array(
        [func(value) for value in encoded.dictionary.to_pylist()], values.type
    )
    return mapped.take(encoded.indices)
