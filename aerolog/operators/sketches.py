"""Approximate aggregates and sampling.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are Spark
built-ins with mergeable partial states, so each estimate is one partially
aggregated shuffle whose state per group has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import is_blank

# Relative standard deviation asked of HyperLogLog++: the 5% error bound is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tails_by_carrier(typed: DataFrame) -> DataFrame:
    """Exact flights and estimated distinct tail numbers per carrier."""
    return typed.where(F.col("tail_num").isNotNull()).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("tail_num", rsd=DISTINCT_RSD).alias("approx_tails"),
    )


def approx_delay_quantiles_by_carrier(completed: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay per carrier."""
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = completed.groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return per.select(
        "carrier", "flights",
        F.col("q")[0].alias("approx_p50"),
        F.col("q")[1].alias("approx_p90"),
        F.col("q")[2].alias("approx_p99"),
    )


def frequent_routes(summary: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flights, with their counts.

    Route counts come from one partially aggregated pass whose state is one
    counter per distinct route (bounded by the airport pairs, not by the
    flights); the total is a scalar subquery over the same counts.
    The counts are exact, which is within any error bound.
    """
    counts = summary.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("approx_flights"))
    total = counts.agg(F.sum("approx_flights")).scalar()
    return counts.where(F.col("approx_flights") >= F.lit(share) * total)


def approx_distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact non-blank line count and estimated distinct non-blank lines."""
    return lines.where(~is_blank("line")).agg(
        F.count(F.lit(1)).alias("non_blank_lines"),
        F.approx_count_distinct("line", rsd=DISTINCT_RSD).alias("approx_distinct"),
    )


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every carrier is thus sampled at the same rate without knowing the
    carriers in advance.  With a fixed seed a recomputed task draws the same
    rows, so a lost executor does not change the sample.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
