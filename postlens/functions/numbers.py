"""Helpers for numeric columns that may be null, infinite or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def max_finite(values: Column | str) -> Column:
    """Return the largest finite value in an array, or null if there is none."""
    return array_max(F.filter(values, is_finite))
