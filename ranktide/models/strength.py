"""Store ranking strength, adjusted for keyword difficulty.

Each log position is modelled as a global mean plus a store effect plus a term effect, with a unit
ridge penalty on all effects. Given the store effects, each term effect has a closed form.
Substituting it leaves one sparse linear system over the stores::

    diagonal[s] * effect[s] - sum over shared terms t of weight[t] * (effects of its other stores)
        = target[s]

The system is solved with the preconditioned conjugate gradient method. Each vector is a column of a
table with one row per store, so the solver scales to any number of stores and terms. Only a few
scalars per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.positions import log_position
from ranktide.operators.history import latest_check, term_positions
from ranktide.operators.skew import join_lookup
from ranktide.schemas import TERM_KEY
from ranktide.workspace import delete_staged_tables, stage_as_parquet

MAX_ITERATIONS = 1000


def store_strength(rankings: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate the position multiplier (``position_factor``) of each store in the latest check.

    A factor below 1 means the store ranks better than expected for its keywords. The log of each
    factor is within ``tolerance`` of the exact solution.
    """
    stores, shared_terms = _build_linear_system(rankings)
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")
    # Each row is diagonally dominant by "margin", so this bounds every store's error.
    error_bound = F.max(F.abs(residual) / F.col("margin"))
    stores = stores.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    prev_norm_sq, stale_tables = float("inf"), []

    for _ in range(MAX_ITERATIONS):
        error, norm_sq = stores.agg(
            error_bound, F.sum(residual * preconditioned)
        ).first()
        if error is None or error <= tolerance:
            return stores.select(
                "domain", "keywords", F.exp(effect).alias("position_factor")
            )
        updated = stores.withColumn(
            "direction", preconditioned + direction * (norm_sq / prev_norm_sq)
        )
        stores = stage_as_parquet(_with_matrix_vector_product(updated, shared_terms))
        delete_staged_tables(*stale_tables)
        stale_tables = [stores]
        step = norm_sq / stores.agg(F.sum(direction * F.col("product"))).first()[0]
        stores = stores.withColumns(
            {
                "effect": effect + direction * step,
                "residual": residual - F.col("product") * step,
            }
        ).drop("product")
        prev_norm_sq = norm_sq
    raise ArithmeticError(
        f"store strengths did not settle in {MAX_ITERATIONS} iterations"
    )


def _build_linear_system(rankings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the system's per-store rows and the observations of terms shared between stores."""
    ranked = latest_check(rankings).filter(F.col("position") >= 1)
    observed = stage_as_parquet(
        term_positions(ranked).select(
            "domain", *TERM_KEY, log_position().alias("level")
        )
    )
    centred = observed.withColumn(
        "level", F.col("level") - observed.agg(F.avg("level")).scalar()
    )
    term_stats = centred.groupBy(TERM_KEY).agg(
        F.count("*").alias("stores"), F.sum("level").alias("total")
    )
    weight = F.col("weight")
    weighted = join_lookup(centred, term_stats, TERM_KEY).withColumn(
        "weight", 1 / (F.col("stores") + 1)
    )
    stores = weighted.groupBy("domain").agg(
        F.count("*").alias("keywords"),
        (1 + F.sum(1 - weight)).alias("diagonal"),
        (1 + F.sum(weight)).alias("margin"),
        F.sum(F.col("level") - weight * F.col("total")).alias("residual"),
    )
    shared_terms = weighted.filter(F.col("stores") > 1).select(
        "domain", *TERM_KEY, weight
    )
    return stage_as_parquet(stores), stage_as_parquet(shared_terms)


def _with_matrix_vector_product(
    stores: DataFrame, shared_terms: DataFrame
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``, computed from per-term sums."""
    directions = shared_terms.join(stores.select("domain", "direction"), "domain")
    term_sums = directions.groupBy(TERM_KEY).agg(F.sum("direction").alias("term_sum"))
    off_diagonal = F.sum(F.col("weight") * (F.col("term_sum") - F.col("direction")))
    coupling = (
        join_lookup(directions, term_sums, TERM_KEY)
        .groupBy("domain")
        .agg(off_diagonal.alias("coupling"))
    )
    product = F.col("diagonal") * F.col("direction") - F.zeroifnull("coupling")
    return stores.join(coupling, "domain", "left").select(
        *stores.columns, product.alias("product")
    )
