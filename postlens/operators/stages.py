"""User-defined pipeline stages, written as Python functions that process one message at a time.

If the logic can be written with column expressions, `messages.transform(function)` is faster.
"""

import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Message = dict[str, Any]
Rule = Callable[[Message], Message | None]

_HASHTAG = re.compile(r"#(\w+)")


def apply_rule(
    messages: DataFrame, rule: Rule, adds: dict[str, str] | None = None
) -> DataFrame:
    """Map each message of a batch or streaming DataFrame to `rule(message)`, dropping None results.

    Each message is passed as a nested dict keyed by column name. `adds` maps the names of any
    additional columns that the rule populates to their Spark types.
    """
    extended = messages.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in (adds or {}).items()}
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transformed = (rule(message) for message in batch.to_pylist())
            yield pa.RecordBatch.from_pylist(
                [record for record in transformed if record is not None], batch.schema
            )

    return extended.mapInArrow(process_batches, extended.schema)


def keep_tagged(message: Message) -> Message | None:
    """Add a post's distinct lowercase `hashtags`, or return None to drop a post that has none."""
    hashtags = dict.fromkeys(_HASHTAG.findall((message["message"] or "").lower()))
    return message | {"hashtags": list(hashtags)} if hashtags else None
