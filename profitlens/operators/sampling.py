"""Estimating the report from a random sample of sales lines.

Lines are sampled before any join (Bernoulli, each line kept with probability
``fraction``), so every later step handles only the sample. Group totals are
scaled by 1 / fraction (the Horvitz-Thompson estimator) and come with a
standard error, sqrt((1 - f) / f^2 * sum of squared sampled profits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.reports import NATION_YEAR, with_order_year


def sample_lines(lineitem: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each stored line independently with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return lineitem.sample(withReplacement=False, fraction=fraction, seed=seed)


def estimate_profit_by_nation_year(sampled_profit_lines: DataFrame, fraction: float) -> DataFrame:
    """Scaled-up profit per nation-year from profit lines of a Bernoulli sample."""
    p = F.col("profit_margin").cast("double")
    scale = 1.0 / fraction
    grouped = with_order_year(sampled_profit_lines).groupBy(*NATION_YEAR).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum(p).alias("_sum"),
        F.sum(p * p).alias("_sq"),
    )
    return grouped.select(
        *NATION_YEAR,
        "sampled_lines",
        (F.col("_sum") * F.lit(scale)).alias("estimated_total_profit"),
        F.sqrt(F.col("_sq") * F.lit((1.0 - fraction) * scale * scale)).alias("standard_error"),
    )
