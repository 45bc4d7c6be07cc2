"""Text column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default the words delimited by ASCII whitespace.

    Returns an empty array for null text.
    """
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII input, lower is equivalent to translate and many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
