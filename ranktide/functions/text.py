"""Keyword matching and normalisation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ranktide.schemas import TEXT_TYPE

# SQL LIKE wildcards and their regex equivalents.
WILDCARDS = {"_": ".", "%": ".*"}


def keyword_like(keyword: Column, pattern: str) -> Column:
    """Build a predicate that matches ``pattern`` anywhere in ``keyword``.

    ``_`` matches one character and ``%`` any sequence of characters. Matching is case-insensitive
    for A-Z only. All other characters, including quotes and backslashes, match literally.
    """
    regex_parts = [
        WILDCARDS.get(char, f"\\x{{{ord(char):x}}}") for char in pattern.strip("%")
    ]
    return keyword.rlike("(?is)" + "".join(regex_parts))


def normalize_keyword(keyword: Column | str) -> Column:
    """Lowercase a keyword and strip accents and surrounding spaces.

    Uses a pandas UDF because Spark has no Unicode normalisation. The UDF is nested so that it is
    serialised with the task and executors do not need this package installed.
    """

    @F.pandas_udf(TEXT_TYPE)
    def normalize(texts: pd.Series) -> pd.Series:
        decomposed = texts.str.normalize("NFD")
        unique_chars = set(decomposed.str.cat())
        accents = {
            ord(char): None
            for char in unique_chars
            if unicodedata.category(char) == "Mn"
        }
        return decomposed.str.translate(accents).str.lower().str.strip(" ")

    return normalize(keyword)
