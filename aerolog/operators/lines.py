"""Counting lines and words of free-text logs.

Lines are compared exactly (no trimming, case folding or Unicode
normalization).  A line is blank when all its characters are at most U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import is_blank

# A word is a maximal run of characters other than these: U+0000-U+0020,
# the no-break space U+00A0 and the ideographic space U+3000.
WORD_SEPARATORS = r"[\x00-\x20\x{00A0}\x{3000}]+"


def line_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct non-blank whole line (64-bit counts)."""
    return (
        lines.where(~is_blank("line"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_lines(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lines, ties broken by binary line order.

    The global window ranks only the per-line counts; Spark plans it as a
    per-partition top-k followed by a single small merge.
    """
    order = [F.col("occurrences").desc(), F.col("line").asc()]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "line", "occurrences")


def line_words(line="line") -> Column:
    """All words of a line, in order."""
    return F.filter(F.split(F.col(line), WORD_SEPARATORS), lambda w: w != "")


def word_index(text_lines: DataFrame) -> DataFrame:
    """Per word and file: how often the file holds it, and the numbers of its lines."""
    found = text_lines.select("file_name", "line_no", F.explode(line_words()).alias("word"))
    return found.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word and the number of lines holding it.

    Each line contributes one (word, 1, 0) entry per word and one
    (word, 0, 1) entry per distinct word, so a single scan and a single
    partially aggregated shuffle give both counts.
    """
    words = line_words()
    entries = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("seen"))),
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("seen"))),
    )
    exploded = lines.select(F.explode(entries).alias("e")).select("e.*")
    return exploded.groupBy("word").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("seen").cast("long").alias("lines_with_word"),
    )
