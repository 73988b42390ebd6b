"""Reproducible stratified sampling by hashing, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 2**53


def keep_with_probability(fraction: float, seed: int, *cols) -> F.Column:
    """True for a row with probability ``fraction``, decided by a hash of its values."""
    u = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_RANGE)).cast("double") / float(_RANGE)
    return u < F.lit(fraction)


def sample_orders_by_category(enriched: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct (category, order_id) pair kept independently with probability f.

    Every stratum is sampled at the same rate, so the kept count per category
    is binomial around f * n.
    """
    pairs = enriched.select("category", "order_id").distinct()
    return pairs.where(keep_with_probability(fraction, seed, F.col("category"), F.col("order_id")))
