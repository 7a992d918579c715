"""License notice detection in pure Spark SQL.

A few short phrases are matched exactly. Full notices, even if partly reworded or line-wrapped, are
matched by an exact set-similarity join between text blocks and templates (Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008).

A token is a word bigram. Blocks overlap by half and are twice as long as the longest template, so
a notice always fits within one block. A block matches if it contains a given fraction of a
template's tokens. Tokens are sorted by ascending corpus frequency, and length, prefix and
positional filters prune candidate pairs without false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.expressions import ascii_lower, complex_literal, let, null_to_empty
from ranktide.workspace import stage_as_parquet

# A word in ASCII-lowercased text: a sequence of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, phrase) pairs. A phrase must match word for word.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs. A template is a common wording of the license's notice.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gfdl", "the GNU Free Documentation License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

LabelledTexts = Sequence[tuple[str, str]]

_INDEX_ENTRIES = """array<struct<
    template: int, label: string, wanted: array<int>, needed: int, rank: int, wanted_at: int>>"""


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Scan for license notices and return ``doc_id, n_words, phrases, blocks`` for every row.

    ``phrases`` lists each phrase match with its zero-based ``word`` offset and its ``label``.
    ``blocks`` lists each block containing at least the ``containment`` fraction of a template's
    tokens, with its ``word`` offset, the ``label`` and the matched fraction (``share``). Both arrays
    are sorted, and empty for null text. Duplicate rows and rows with a null id are preserved.
    """
    bigrams = [
        (label, set(map(" ".join, pairwise(_tokenize(text)))))
        for label, text in templates
    ]
    if not (0 < containment <= 1 and bigrams and all(tokens for _, tokens in bigrams)):
        raise ValueError(
            "need templates of two words or more, and a containment in (0, 1]"
        )
    vocabulary = sorted(set().union(*(tokens for _, tokens in bigrams)))
    stride = max(len(_tokenize(text)) for _, text in templates)

    words = F.regexp_extract_all(ascii_lower(null_to_empty("text")), F.lit(WORD), 0)
    scan_result = let(
        words, lambda bound: _match_phrases_and_tokens(bound, vocabulary, phrases)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scanned = stage_as_parquet(
        docs.select(row_id, "doc_id", scan_result.alias("found"))
    ).select("*", "found.*")

    hits = scanned.select("row", F.inline("tokens"))
    # Collects at most one row per template token; other tokens cannot contribute to an overlap.
    counts = dict(hits.groupBy("token").count().collect())
    token_order = sorted(vocabulary, key=lambda token: counts.get(token, 0))
    matches = _join_templates(
        _build_token_blocks(hits, token_order, stride),
        _build_prefix_index(bigrams, token_order, containment),
    )
    block = F.struct((F.col("block") * stride).alias("word"), "label", "share")
    row_matches = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(block)).alias("blocks")
    )
    blocks = F.coalesce("blocks", F.array()).alias("blocks")
    return scanned.join(row_matches, "row", "left").select(
        "doc_id", "n_words", "phrases", blocks
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _match_phrases_and_tokens(
    words: Column, vocabulary: list[str], phrases: LabelledTexts
) -> Column:
    """Return a struct of ``n_words`` and the positions of ``phrases`` and template ``tokens``."""
    tokenized = [{"label": label, "words": _tokenize(text)} for label, text in phrases]
    phrase_array = complex_literal(
        tokenized, "array<struct<label: string, words: array<string>>>"
    )
    phrase_first_words = {phrase["words"][0] for phrase in tokenized}
    first_words = phrase_first_words | {token.partition(" ")[0] for token in vocabulary}

    def match_phrases_at(pos: Column) -> Column:
        def is_match(phrase: Column) -> Column:
            return (
                F.transform(phrase.words, lambda _, n: F.get(words, pos + n))
                == phrase.words
            )

        offset = pos.cast("long").alias("word")
        return F.transform(
            F.filter(phrase_array, is_match),
            lambda x: F.struct(offset, x.label.alias("label")),
        )

    def get_token_at(pos: Column) -> Column:
        return F.concat(words[pos], F.lit(" "), F.get(words, pos + 1))

    def match_candidates(candidates: Column) -> Column:
        phrase_starts = F.filter(
            candidates, lambda pos: words[pos].isin(sorted(phrase_first_words))
        )
        token_starts = F.filter(
            candidates, lambda pos: get_token_at(pos).isin(vocabulary)
        )
        tokens = F.transform(
            token_starts,
            lambda pos: F.struct(pos.alias("word"), get_token_at(pos).alias("token")),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.flatten(F.transform(phrase_starts, match_phrases_at)).alias("phrases"),
            tokens.alias("tokens"),
        )

    positions = F.sequence(F.lit(0), F.size(words))
    return let(
        F.filter(positions, lambda pos: F.get(words, pos).isin(sorted(first_words))),
        match_candidates,
    )


def _build_token_blocks(
    hits: DataFrame, token_order: list[str], stride: int
) -> DataFrame:
    """Return ``row, block, ranks``, with each block's tokens as sorted indices in ``token_order``."""
    last_block = F.floor(F.col("word") / stride)
    block = F.explode(
        F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)
    ).alias("block")
    rank = (
        F.array_position(
            complex_literal(token_order, "array<string>"), F.col("token")
        ).cast("int")
        - 1
    )
    ranked = hits.select("row", rank.alias("rank"), block)
    return ranked.groupBy("row", "block").agg(
        F.sort_array(F.collect_set("rank")).alias("ranks")
    )


def _build_prefix_index(
    templates: list[tuple[str, set[str]]], token_order: list[str], containment: float
) -> list[Mapping]:
    """Index enough of each template's rarest tokens that any match must contain at least one."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    entries = []
    for template_id, (label, tokens) in enumerate(templates):
        ranks = sorted(map(token_ranks.get, tokens))
        min_overlap = math.ceil(round(containment * len(ranks), 9))
        template = {
            "template": template_id,
            "label": label,
            "wanted": ranks,
            "needed": min_overlap,
        }
        prefix = ranks[: len(ranks) - min_overlap + 1]
        entries += [
            {**template, "rank": rank, "wanted_at": pos}
            for pos, rank in enumerate(prefix)
        ]
    return entries


def _join_templates(blocks: DataFrame, entries: list[Mapping]) -> DataFrame:
    """Return ``row, block, label, share`` for block-template pairs that meet the minimum overlap."""
    index = blocks.sparkSession.range(1).select(
        F.inline(complex_literal(entries, _INDEX_ENTRIES))
    )
    size = F.size("ranks")
    min_overlap = F.col("needed")

    min_size = min(entry["needed"] for entry in entries)
    prefix = F.posexplode(F.slice("ranks", 1, size - min_size + 1)).alias("at", "rank")
    probes = (
        blocks.filter(size >= min_size)
        .select("*", prefix)
        .join(F.broadcast(index), "rank")
    )
    length_filter = size >= min_overlap
    prefix_filter = F.col("at") <= size - min_overlap
    candidates = (
        probes.filter(length_filter & prefix_filter)
        .groupBy("row", "block", "ranks", "template", "label", "wanted", "needed")
        .agg(
            F.count("*").alias("shared"),
            *[F.max(col).alias(col) for col in ("at", "wanted_at")]
        )
    )

    # Any remaining overlap must come after the last token common to both prefixes.
    block_suffix = F.slice("ranks", F.col("at") + 2, size)
    template_suffix = F.slice("wanted", F.col("wanted_at") + 2, F.size("wanted"))
    position_filter = (
        F.col("shared") + F.least(F.size(block_suffix), F.size(template_suffix))
        >= min_overlap
    )
    overlap = F.col("shared") + F.size(F.array_intersect(block_suffix, template_suffix))
    share = (overlap / F.size("wanted")).alias("share")
    return candidates.filter(position_filter & (overlap >= min_overlap)).select(
        "row", "block", "label", share
    )
