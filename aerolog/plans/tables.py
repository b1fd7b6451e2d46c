"""Jobs that load deliveries and keep the flight history as tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.operators.joins import sized_broadcast
from aerolog.operators.lines import word_index
from aerolog.operators.punctuality import monthly_punctuality
from aerolog.operators.scorecards import carrier_totals, scorecards
from aerolog.operators.transforms import clean_flights, flight_operations, typed_columns
from aerolog.operators.review import review_delivery
from aerolog.plans import inputs
from aerolog.plans.workspace import fresh_path, shared_dir
from aerolog.sinks import tables
from aerolog.sinks.word_index import read_word_index, write_word_index
from aerolog.sources import lookups
from aerolog.sources.delivery import classify_lines, delivered_flights, parse_delivery
from aerolog.sources.flights import split_cut_off

# Source name under which the initial flight history is logged in the append log.
HISTORY_SOURCE = "flights"
# Stored carrier totals; folders of earlier versions lack the file's name.
TOTALS = "file_name string, carrier string, flights long, cancelled long, diverted long, tails binary, delays binary"


def _stable_root(spark: SparkSession, name: str, data_dir: str) -> str:
    key = hashlib.sha1(str(data_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}/{key}"


def ingest_lines(flight_lines: DataFrame, out: str) -> DataFrame:
    """Parse a delivery and write parsed rows, rejects and line counts under ``out``.

    Returns the line counts (read, header, rejected, parsed) as one row.
    """
    split = parse_delivery(flight_lines)
    split.rows.write.mode("errorifexists").parquet(f"{out}/flights")
    split.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    kind = F.col("kind")
    counts = classify_lines(flight_lines).agg(
        F.count(F.lit(1)).alias("read_lines"),
        F.count_if(kind == "header").alias("header_lines"),
        F.count_if(kind.isin("blank", "short")).alias("rejected_lines"),
        F.count_if(kind == "parsed").alias("parsed_lines"),
    )
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    return flight_lines.sparkSession.read.parquet(f"{out}/counts")


def ingest_flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered lines into 29 text fields and write them as a table.

    Header lines are dropped, damaged lines go to a reject table with their
    reason, and the line counts are written beside them.  Returns the parsed
    table as written.
    """
    out = fresh_path(spark, "ingest_flight_delivery")
    ingest_lines(inputs.flight_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/flights")


def review_flight_delivery(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hold back doubtful rows of a delivery, with their reasons, before it is loaded.

    Writes ``held`` with all fields and reasons, ``ready`` with the rows to load
    and ``reasons`` with the number of rows per reason.  Returns the places and
    reasons of the rows held back.
    """
    out = out or fresh_path(spark, "review_flight_delivery")
    reviewed = review_delivery(
        parse_delivery(inputs.flight_lines(spark, data_dir)).rows,
        inputs.raw_flights(spark, data_dir),
        lookups.clean_carriers(inputs.carriers(spark, data_dir)),
        lookups.clean_airports(inputs.airports(spark, data_dir)),
        f"{out}/compared",
    )
    # One write decides all rows; `good` names their folders.
    good = F.size("reasons") == 0
    reviewed.withColumn("good", good).write.mode("errorifexists").partitionBy("good").parquet(f"{out}/reviewed")
    stored = spark.read.schema(reviewed.schema.add("good", "boolean")).parquet(f"{out}/reviewed")
    stored.where("good").select("file_name", "line_no", *S.FLIGHT_FIELDS).write.mode("errorifexists").parquet(f"{out}/ready")
    held = stored.where("not good").drop("good")
    held.write.mode("errorifexists").parquet(f"{out}/held")
    held = spark.read.parquet(f"{out}/held")
    held.select(F.explode("reasons").alias("reason")).groupBy("reason").count().write.mode("errorifexists").parquet(f"{out}/reasons")
    return held.select("file_name", "line_no", "reasons")


def log_word_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write an index from each word of the logs to its files and lines; return it.

    ``sinks.word_index.look_up_word`` finds one word in it without reading the rest.
    """
    out = out or fresh_path(spark, "log_word_index")
    write_word_index(word_index(inputs.text_lines(spark, data_dir)), out)
    return read_word_index(spark, out)


def start_history(spark: SparkSession, root: str, flights: DataFrame) -> None:
    """Load the stored flight rows as the first batch of the history, once."""
    done = tables.loaded_names(spark, root).where(F.col("file_name") == HISTORY_SOURCE)
    if done.limit(1).count() == 0:
        names = spark.createDataFrame([(HISTORY_SOURCE,)], "file_name string")
        tables.append_batch(flights.select(*S.FLIGHT_FIELDS), names, root)


def append_delivery(spark: SparkSession, root: str, flight_lines: DataFrame) -> None:
    """Append the parsed lines of files not yet loaded, as one atomic batch.

    Files are recognised by ``file_name``: a file already logged is skipped
    whatever its content, so reruns and restarts add every line exactly once.
    """
    loaded = tables.loaded_names(spark, root).select("file_name")
    pending = flight_lines.join(sized_broadcast(loaded), "file_name", "left_anti")
    names = pending.select("file_name").distinct()
    if names.limit(1).count() == 0:
        return
    tables.append_batch(delivered_flights(pending), names, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The flight history: every row of every logged batch."""
    return tables.read_batches(spark, root).select(*S.FLIGHT_FIELDS)


def append_delivery_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new delivery to the flight history, exactly once per file.

    The history lives under the shared folder, keyed by the data folder, so
    running this job again finds the files already loaded and adds nothing.
    """
    root = _stable_root(spark, "flight_history_log", data_dir)
    start_history(spark, root, inputs.raw_flights(spark, data_dir))
    append_delivery(spark, root, inputs.flight_lines(spark, data_dir))
    return read_history(spark, root)


def flight_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed flights as a table partitioned by year and month.

    Each run publishes a whole new version and then switches readers to it,
    so a rerun replaces the table atomically.  Cut-off rows go to a reject
    table of the same version.  Returns the current table with its columns
    in flight order.
    """
    root = _stable_root(spark, "flight_history_table", data_dir)
    split = clean_flights(inputs.raw_flights(spark, data_dir))
    split.rejects.write.mode("errorifexists").parquet(fresh_path(spark, "flight_history_rejects"))
    # Rows of a month go to few files of an even size, however large the input.
    rows = split.rows.hint("rebalance", "year", "month")
    tables.publish_version(rows, root, partition_by=["year", "month"])
    current = tables.read_current(spark, root)
    return current.select(*S.FLIGHT_FIELDS)


def combined_history_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality over the history and the parsed new delivery together."""
    history = inputs.raw_flights(spark, data_dir).select(*S.FLIGHT_FIELDS)
    delivery = delivered_flights(inputs.flight_lines(spark, data_dir))
    both = history.unionByName(delivery)
    return monthly_punctuality(flight_operations(split_cut_off(both).rows))


def _write_scorecards(spark: SparkSession, root: str) -> None:
    """Write the scorecards after each file whose totals are stored but that has none yet."""
    written = tables.loaded_names(spark, f"{root}/cards").select("file_name")
    files = tables.loaded_names(spark, f"{root}/totals").select("file_name").join(sized_broadcast(written), "file_name", "left_anti")
    if files.isEmpty():
        return
    totals = tables.read_batches(spark, f"{root}/totals", TOTALS)
    tables.append_batch(scorecards(totals, sized_broadcast(files)), files, f"{root}/cards")


def update_scorecards(spark: SparkSession, root: str, flights: DataFrame, names: DataFrame) -> None:
    """Add the totals of new files and write every carrier's scorecard after each of them.

    ``flights`` are typed and tell their ``file_name``; ``names`` lists all files,
    also those without flights.  However many files are new, their flights are read once.
    Files are logged with either write, so each is added once, and a run that
    stopped between the two is made up for by the next.
    """
    _write_scorecards(spark, root)
    loaded = sized_broadcast(tables.loaded_names(spark, f"{root}/totals").select("file_name"))
    new = names.join(loaded, "file_name", "left_anti").distinct()
    if new.isEmpty():
        return
    tables.append_batch(carrier_totals(flights.join(loaded, "file_name", "left_anti")), new, f"{root}/totals")
    _write_scorecards(spark, root)


def carrier_scorecards_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier's scorecard after each delivered file, from stored totals.

    The history is read once, and each file once; files that were added before
    are skipped.  Deliveries are taken in the order of their names.
    """
    root = _stable_root(spark, "carrier_scorecards", data_dir)
    history = inputs.typed(spark, data_dir).withColumn("file_name", F.lit(HISTORY_SOURCE))
    update_scorecards(spark, root, history, spark.createDataFrame([(HISTORY_SOURCE,)], "file_name string"))
    lines = inputs.flight_lines(spark, data_dir)
    # Parsed lines have no headers and no cut-off rows among them.
    delivered = typed_columns(parse_delivery(lines).rows, ["file_name"]).withColumnRenamed("raw_file_name", "file_name")
    update_scorecards(spark, root, delivered, lines.select("file_name"))
    return tables.read_batches(spark, f"{root}/cards").where(F.col("file_name") != HISTORY_SOURCE)
