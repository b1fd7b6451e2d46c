"""Carrier scorecards from totals that add up, so that old flights are never read again.

Counts are summed; distinct aircraft and the median delay come from sketches of
fixed size that merge without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import status_of

#: Sketch sizes: under 1 % error of the distinct count (one standard deviation), and under 0.5 % of rank.
DISTINCT_LG_K = 14
QUANTILE_K = 1000


def carrier_totals(typed: DataFrame) -> DataFrame:
    """What a scorecard needs of some files' flights, in one row per ``file_name`` and carrier."""
    status = status_of("cancelled", "diverted")
    return typed.groupBy("file_name", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(status == S.STATUS_CANCELLED).alias("cancelled"),
        F.count_if(status == S.STATUS_DIVERTED).alias("diverted"),
        F.hll_sketch_agg("tail_num", DISTINCT_LG_K).alias("tails"),
        F.kll_sketch_agg_bigint(F.when(status == S.STATUS_COMPLETED, F.col("arr_delay").cast("long")), QUANTILE_K).alias("delays"),
    )


def _merged() -> dict[str, F.Column]:
    """Each column of several totals added up."""
    return {
        **{c: F.sum(c) for c in ("flights", "cancelled", "diverted")},
        "tails": F.hll_union_agg("tails"), "delays": F.kll_merge_agg_bigint("delays", QUANTILE_K),
    }


def scorecards(totals: DataFrame, files: DataFrame) -> DataFrame:
    """Each carrier's rates, aircraft and median delay after each of ``files``, by their names in order.

    A scorecard covers all flights of its file, of those before it and of every
    file in ``totals`` that is not in ``files``.  Carriers without a flight in a
    file still have their row.
    """
    added = files.select("file_name", F.lit(True).alias("shown"))
    # The files that came before share the null name, which is first in order.
    placed = totals.join(added, "file_name", "left").withColumn("file_name", F.when(F.col("shown"), F.col("file_name")))
    by_file = placed.groupBy("file_name", "carrier").agg(*[c.alias(n) for n, c in _merged().items()])
    cards = totals.select("carrier").distinct().crossJoin(added)
    # Rows of one name count together.
    so_far = Window.partitionBy("carrier").orderBy(F.asc_nulls_first("file_name"))
    running = by_file.unionByName(cards, allowMissingColumns=True).select("file_name", "carrier", "shown", *[c.over(so_far).alias(n) for n, c in _merged().items()])
    merged = running.where("shown AND flights > 0")
    completed = F.col("flights") > F.col("cancelled") + F.col("diverted")
    return merged.select(
        "file_name", "carrier", F.col("flights").alias("total_flights"),
        (F.col("cancelled") / F.col("flights")).alias("cancelled_rate"),
        (F.col("diverted") / F.col("flights")).alias("diverted_rate"),
        F.hll_sketch_estimate("tails").alias("aircraft"),
        F.when(completed, F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5))).cast("int").alias("median_arr_delay"),
    )
