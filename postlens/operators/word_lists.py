"""Match message tokens against a per-language word list, such as a lexicon or glossary."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from postlens.operators.joins import fits_broadcast, lookup_join, shuffle_join
from postlens.session import materialise


class WordLookup:
    """A lookup table with a unique key of `lang` and `word`, snapshotted at construction.

    A table within the broadcast limit is looked up in a UDF, with no shuffle. A larger one is
    joined to the exploded words, and the matches are joined back by row ID. Both strategies
    produce exactly one output row per input row.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._fields = entries.drop("lang", "word").schema
        keyed_entries = entries.select(
            concat(_key_prefix(col("lang")), "word").alias("key"), *self._fields.names
        )
        keyed_entries = keyed_entries.dropna(subset="key")
        self._size = keyed_entries.count()
        self._shared = None
        if fits_broadcast(keyed_entries, self._size):
            table = keyed_entries.toArrow()
            keys = pd.Index(table["key"].to_pylist(), dtype=object)
            if not keys.is_unique:
                raise ValueError("A word list must hold each word once per language.")
            self._shared = entries.sparkSession.sparkContext.broadcast(
                (keys, table.drop_columns("key"))
            )
        else:
            self._entries = materialise(keyed_entries, "word-list")

    def with_matches(self, df: DataFrame, language: Column, words: Column) -> DataFrame:
        """Add `matches`, holding the position (`place`) and entry fields of each matched word, in token order."""
        if self._shared is not None:
            return df.withColumn("matches", self._look_up(_key_prefix(language), words))
        with_row_ids = materialise(
            df.withColumn("_row", monotonically_increasing_id()), "texts"
        )
        exploded = with_row_ids.select(
            "_row",
            _key_prefix(language).alias("prefix"),
            posexplode(words).alias("place", "word"),
        )
        matched = lookup_join(
            exploded.withColumn("key", concat("prefix", "word")),
            self._entries,
            "key",
            size=self._size,
        )
        sorted_matches = sort_array(
            collect_list(struct("place", *self._fields.names))
        ).alias("matches")
        joined = shuffle_join(
            with_row_ids, matched.groupBy("_row").agg(sorted_matches), "_row", "left"
        )
        return joined.withColumn("matches", coalesce("matches", array())).drop("_row")

    def _look_up(self, prefix: Column, words: Column) -> Column:
        broadcast_table = self._shared

        @arrow_udf(
            ArrayType(StructType([StructField("place", IntegerType()), *self._fields]))
        )
        def find_listed_words(prefixes: pa.Array, token_lists: pa.Array) -> pa.Array:
            keys, entries = broadcast_table.value
            lengths = token_lists.value_lengths().fill_null(0).to_numpy()
            row_indices = np.repeat(np.arange(len(token_lists)), lengths)
            offsets = np.append(0, np.cumsum(lengths))
            encoded_keys = pc.binary_join_element_wise(
                prefixes.take(row_indices), token_lists.flatten(), ""
            ).dictionary_encode("encode")
            entry_indices = keys.get_indexer(
                encoded_keys.dictionary.to_numpy(zero_copy_only=False)
            )[encoded_keys.indices.to_numpy()]
            match_indices = np.flatnonzero(entry_indices >= 0)
            positions = pa.array(
                match_indices - offsets[row_indices[match_indices]], pa.int32()
            )
            columns = [
                column.combine_chunks()
                for column in entries.take(entry_indices[match_indices]).columns
            ]
            matches = pa.StructArray.from_arrays(
                [positions, *columns], ["place", *entries.column_names]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(match_indices, offsets).astype(np.int32), matches
            )

        return find_listed_words(prefix, words)


def _key_prefix(language: Column) -> Column:
    """Build the language prefix of a lookup key. Including its length makes the start of the word unambiguous."""
    return concat(length(language).cast("string"), lit(" "), language)
