"""Checks that assess a file set before analysis: field profiles, repeated
rows, codes missing from the lookups, ambiguous lookup codes and the line
accounting of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import int_or_null, row_hash
from aerolog.sources.delivery import (
    KIND_BLANK,
    KIND_HEADER,
    KIND_PARSED,
    KIND_SHORT,
    classify_lines,
)


def _field_values(rows: DataFrame) -> DataFrame:
    """One (column_name, value) pair per field of every row."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in S.FLIGHT_FIELDS)
    return rows.select(
        F.expr(f"stack({len(S.FLIGHT_FIELDS)}, {pairs}) AS (column_name, value)")
    )


def flight_field_profile(rows: DataFrame) -> DataFrame:
    """Per field: rows, nulls, 'NA' markers, empty values, bad numbers, distinct values.

    Values are first counted per (field, value) - a partial aggregate that
    collapses repeats on the map side - and the profile is built from those
    counts, so the 29 distinct counts cost one shuffle, not 29.
    """
    per_value = _field_values(rows).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    v = F.col("value")
    n = F.col("n")
    numeric = ~F.col("column_name").isin(*sorted(S.TEXT_FIELDS))
    bad = v.isNotNull() & (v != "NA") & (v != "") & int_or_null(v).isNull()
    profile = per_value.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_count"),
        F.sum(F.when(v == "NA", n).otherwise(0)).alias("na_count"),
        F.sum(F.when(v == "", n).otherwise(0)).alias("empty_count"),
        F.sum(F.when(bad, n).otherwise(0)).alias("bad_number_count"),
        F.count(v).alias("distinct_count"),
    )
    # An empty table has every field too, with zero counts.
    fields = rows.sparkSession.createDataFrame([(c,) for c in S.FLIGHT_FIELDS], "column_name string")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in profile.columns[1:]}
    counts["bad_number_count"] = F.when(numeric, counts["bad_number_count"]).alias("bad_number_count")
    return fields.join(profile, "column_name", "left").select("column_name", *counts.values())


def count_hashes(rows: DataFrame) -> DataFrame:
    """Each ``hash`` of the rows' fields with ``n``, the number of rows that have it."""
    return rows.select(row_hash(rows.columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))


def split_by_hash(rows: DataFrame, hashes: DataFrame, max_hashes: int = 4_000_000) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash is not among ``hashes``, and those that must be compared.

    ``hashes`` is sent to every executor, so no row is shuffled.  When there are
    more than ``max_hashes``, all rows are left to be compared.
    """
    if hashes.limit(max_hashes + 1).count() > max_hashes:
        return rows.where(F.lit(False)), rows
    known = F.broadcast(hashes.select("hash"))
    hashed = rows.withColumn("hash", row_hash(rows.columns))
    return tuple(hashed.join(known, "hash", how).select(rows.columns) for how in ("left_anti", "left_semi"))


def row_copies(rows: DataFrame, scratch: str) -> DataFrame:
    """Each distinct row once, with ``copies``, its number of occurrences.

    Only a hash of each row is shuffled.  Rows that share theirs are grouped on all
    fields, nulls being equal; the others occur once.  ``scratch`` is a new folder
    for the shared hashes.
    """
    count_hashes(rows).where("n > 1").write.mode("errorifexists").parquet(scratch)
    single, shared = split_by_hash(rows, rows.sparkSession.read.parquet(scratch))
    copies = F.count(F.lit(1)).alias("copies")
    return single.withColumn("copies", F.lit(1).cast("long")).unionByName(shared.groupBy(*rows.columns).agg(copies))


def repeated_only(copies: DataFrame) -> DataFrame:
    """Rows of ``row_copies`` that occur at least twice."""
    return copies.where(F.col("copies") >= 2)


def repeated_rows(rows: DataFrame, scratch: str) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of ``copies``."""
    return repeated_only(row_copies(rows, scratch))


def deduplicated(rows: DataFrame, scratch: str) -> DataFrame:
    """Each distinct row once."""
    return row_copies(rows, scratch).drop("copies")


def unmatched_lookup_codes(rows: DataFrame, carrier_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Carrier, origin and destination codes with no exactly equal lookup code.

    Codes are counted first; only the few distinct codes meet the lookups,
    through anti joins.
    """
    used = rows.select(
        F.expr("stack(3, 'carrier', carrier, 'origin', origin, 'dest', dest) AS (kind, code)")
    ).where(F.col("code").isNotNull())
    counts = used.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("flights"))
    carriers = carrier_codes.select(F.lit("carrier").alias("kind"), F.col("carrier").alias("code"))
    origins = airport_codes.select(F.lit("origin").alias("kind"), F.col("iata").alias("code"))
    dests = airport_codes.select(F.lit("dest").alias("kind"), F.col("iata").alias("code"))
    known = carriers.unionByName(origins).unionByName(dests).distinct()
    return counts.join(known, ["kind", "code"], "left_anti").select("kind", "code", "flights")


def repeated_lookup_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Lookup codes found on several rows, with the number of distinct rows."""
    def repeats(df: DataFrame, kind: str, code: str) -> DataFrame:
        return (
            df.groupBy(F.col(code).alias("code"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
            )
            .where(F.col("rows") >= 2)
            .select(F.lit(kind).alias("kind"), "code", "rows", "distinct_rows")
        )

    return repeats(carriers, "carrier", "carrier").unionByName(repeats(airports, "airport", "iata"))


def delivery_file_summary(flight_lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, header, blank, short and parsed lines, CRLF
    endings and the line number range."""
    kind = F.col("kind")
    return classify_lines(flight_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == KIND_HEADER).alias("header_lines"),
        F.count_if(kind == KIND_BLANK).alias("blank_lines"),
        F.count_if(kind == KIND_SHORT).alias("short_lines"),
        F.count_if(kind == KIND_PARSED).alias("parsed_lines"),
        F.count_if(F.col("crlf")).alias("crlf_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
