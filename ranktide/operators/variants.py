"""Clustering of near-duplicate keywords, such as singular, plural and unaccented spellings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.decimals import to_wide_decimal
from ranktide.functions.text import normalize_keyword
from ranktide.operators.components import with_component, with_node_ids
from ranktide.operators.skew import join_lookup
from ranktide.operators.watchlist import get_tracked_series
from ranktide.schemas import SERIES_KEY
from ranktide.workspace import materialize

_FORM_KEY = ["form", "domain", "country"]


def group_keyword_variants(config: DataFrame) -> DataFrame:
    """Return each tracked series with its family's highest-volume keyword, size and total volume.

    Two keywords in the same store and country share an edge if their Levenshtein distance is at
    most 1 after normalizing accents, case and surrounding spaces. A family is a connected
    component of this graph. Keywords that are empty after normalization are omitted.
    """
    normalized = with_node_ids(
        get_tracked_series(config).withColumn("form", normalize_keyword("keyword"))
    )
    series = normalized.filter(F.col("form") != "")
    forms = series.groupBy(_FORM_KEY).agg(F.min("node").alias("node"))
    exact_matches = join_lookup(
        series, forms.withColumnRenamed("node", "other"), _FORM_KEY
    )
    edges = exact_matches.select("node", "other").unionByName(
        _build_single_edit_edges(forms)
    )

    members = materialize(with_component(series.drop("form"), edges))
    families = members.groupBy("component").agg(
        F.min(F.struct(-to_wide_decimal("volume"), "keyword"))["keyword"].alias(
            "head_keyword"
        ),
        F.count("*").alias("family_size"),
        F.sum("volume").alias("family_volume"),
    )
    return join_lookup(members, families, ["component"]).select(
        *SERIES_KEY, "head_keyword", "family_size", "family_volume"
    )


def _build_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Build edges connecting all distinct forms at edit distance 1, without pairwise comparison.

    Each form is emitted unchanged (``gap`` 0) and once per single-character deletion. Forms with
    the same deletion variant at the same position differ by a substitution; a form equal to that
    variant differs from each of them by an insertion. One edge from each form to a common
    representative then replaces the pairwise edges.

    Forms that share a variant are within one edit of it, so their number is bounded by the
    alphabet size and keyword length, not by the store's size. Variants are hashed before the
    shuffle, which keeps its size linear in the keyword length.
    """
    form, deletion_pos = F.col("form"), F.col("gap")
    variant = F.concat(F.left(form, deletion_pos - 1), F.substr(form, deletion_pos + 1))
    deletion_variants = forms.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(form)))
    ).select("node", "gap", F.unhex(F.md5(variant)).alias("rest"), "domain", "country")
    variant_window = Window.partitionBy("rest", "domain", "country").orderBy(
        deletion_pos
    )
    representative = F.coalesce(
        F.min(F.when(deletion_pos == 0, F.col("node"))).over(variant_window),
        F.min("node").over(
            variant_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    )
    return deletion_variants.select("node", representative.alias("other"))
