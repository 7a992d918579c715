"""Column expressions shared by the pure Spark SQL operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, an expression used inside a ``transform`` or ``filter`` lambda is
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal in one JVM call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def long_to_hex(value: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return F.format_string("%016x", value)
