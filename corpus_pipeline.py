"""From raw documents to packed training sequences.

Each stage gets the documents that the last one kept and writes its result, so a
run can go on from any stage.  All stages but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import queries as q
from aerolog.llm.decontamination import find_benchmark_passages
from aerolog.llm.jaccard_join import link_similar_documents
from aerolog.llm.quality_rules import apply_quality_rules
from aerolog.llm.storage import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return q.with_quality_score(spark, docs, folder).where(F.col("score") >= q.LEAST_SCORE).select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``, which tells all rows apart.

    That is the document's id where no id is missing or repeated, which takes the
    ids alone to find out; else rows are numbered, in a stored copy so that the
    numbers stay.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    return stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id.

    Where ids are missing or repeated, the one that stands first is kept.
    Documents without a word are similar to nothing and stay.
    """
    rows = with_row_id(docs)
    groups = link_similar_documents(rows.select(F.col("row_id").alias("doc_id"), "text")).where("doc_id <> component_id")
    return rows.join(stored(groups.select(F.col("doc_id").alias("row_id")), "near-duplicates"), "row_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    rows = with_row_id(docs)
    found = find_benchmark_passages(rows.select(F.col("row_id").alias("doc_id"), "text"), q.table(spark, folder, "benchmark"))
    return rows.join(stored(found.select(F.col("doc_id").alias("row_id")).distinct(), "leaks"), "row_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the documents in full sequences, ready for training."""
    return q.training_sequences(spark, docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = q.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
