"""Conversions between language codes and locales."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    substring,
    try_element_at,
)

DUTCH, ENGLISH = "nl", "en"

# Default locale for each language that is common in the region's posts.
LOCALES = {
    "de": "de_DE.UTF-8",
    "en": "en_US.UTF-8",
    "es": "es_ES.UTF-8",
    "fr": "fr_FR.UTF-8",
    "nl": "nl_NL.UTF-8",
    "tr": "tr_TR.UTF-8",
}


def language_to_locale(code: Column | str) -> Column:
    """Map a case-insensitive language code to its locale, falling back to the code with '.utf-8' appended."""
    locale_map = map_from_arrays(lit(list(LOCALES)), lit(list(LOCALES.values())))
    return coalesce(
        try_element_at(locale_map, lower(code)), concat(code, lit(".utf-8"))
    )


def locale_to_language(locale: Column | str) -> Column:
    """Extract the lowercase two-letter language code from a locale."""
    return lower(substring(locale, 1, 2))
