"""Streaming queries over arriving flight rows, delivery lines and log lines.

Functions here build and start queries; they take the source path (a folder
or glob of Parquet files), an output folder and a checkpoint folder.  A query
started with ``available_now=True`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolog import schema as S
from aerolog.functions import row_hash, status_of
from aerolog.operators.joins import sized_broadcast
from aerolog.operators.punctuality import monthly_outcome_counts, outcome_rates
from aerolog.operators.transforms import (
    clean_flights,
    delayed_flights,
    flight_operations,
    flight_summary,
    completed_flights,
)
from aerolog.sinks import tables
from aerolog.sinks.text import delimited_lines
from aerolog.sources.delivery import parse_delivery
from aerolog.sources.flights import data_rows, split_cut_off
from aerolog.sources.lookups import carrier_lookup
from aerolog.operators.lines import line_counts
from aerolog.operators.schedules import CLOCK_PATTERN, options_within, scheduled_moment
from aerolog.operators.timeseries import with_flight_date

LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path``, with a fixed schema.

    A batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def delayed_flights_stream(flights: DataFrame, out: str, checkpoint: str,
                           delay_over: int = 1, distance_over: int = 1,
                           available_now: bool = False) -> list[StreamingQuery]:
    """Append comma-joined lines of delayed long flights; rejects to a side folder.

    Two file-sink queries share the source: ``out/lines`` (text) and
    ``out/rejects`` (Parquet), each with its own checkpoint.
    """
    split = delayed_flights(flights, delay_over, distance_over)
    lines = delimited_lines(split.rows)
    q1 = _start(lines.writeStream.format("text").option("path", f"{out}/lines"),
                f"{checkpoint}/lines", available_now)
    q2 = _start(split.rejects.writeStream.format("parquet").option("path", f"{out}/rejects"),
                f"{checkpoint}/rejects", available_now)
    return [q1, q2]


def _publish_each_batch(result_of_batch, root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.publish_version(result_of_batch(batch), root)
    return publish


def monthly_punctuality_stream(flights: DataFrame, root: str, checkpoint: str,
                               available_now: bool = False) -> StreamingQuery:
    """Keep monthly outcome counters in state; publish the rates after each batch.

    The state holds one row of counters per month, so it stays tiny however
    many rows stream in, and late rows of any month are always counted.
    """
    counts = monthly_outcome_counts(flight_operations(split_cut_off(flights).rows))
    publish = _publish_each_batch(lambda b: outcome_rates(b, "month"), root)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def carrier_disruption_stream(flights: DataFrame, carriers: DataFrame, root: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Keep per-carrier counters in state; label them from the static lookup.

    The lookup is joined inside each batch, on the few per-carrier rows.
    """
    summary = flight_summary(clean_flights(flights).rows)
    st = F.col("status")
    counts = summary.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(st == S.STATUS_CANCELLED).alias("n_cancelled"),
        F.count_if(st == S.STATUS_DIVERTED).alias("n_diverted"),
    )
    names = carrier_lookup(carriers)

    def result(batch: DataFrame) -> DataFrame:
        total = F.col("total_flights")
        rated = batch.select(
            "carrier", "total_flights",
            (F.col("n_cancelled") / total).cast("double").alias("cancelled_rate"),
            (F.col("n_diverted") / total).cast("double").alias("diverted_rate"),
        )
        return rated.join(sized_broadcast(names), "carrier", "left").select(
            "carrier", "carrier_name", "total_flights", "cancelled_rate", "diverted_rate"
        )

    publish = _publish_each_batch(result, root)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def line_counts_stream(lines: DataFrame, root: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Keep per-line counts in state and append the changed counts each batch.

    Distinct lines grow with the logs, so only the lines a batch touched are
    written (update mode) to a change log; ``sinks.tables.read_latest(root,
    ["line"])`` gives the current counts.
    """
    counts = line_counts(lines.select("line"))

    def record(batch: DataFrame, batch_id: int) -> None:
        tables.append_changes(batch, batch_id, root)

    return _start(counts.writeStream.outputMode("update").foreachBatch(record), checkpoint, available_now)


def delivery_ingest_stream(flight_lines: DataFrame, out: str, checkpoint: str,
                           available_now: bool = False) -> list[StreamingQuery]:
    """Parse delivery lines as they land: parsed rows and rejects, exactly once."""
    split = parse_delivery(flight_lines)
    q1 = _start(split.rows.writeStream.format("parquet").option("path", f"{out}/flights"),
                f"{checkpoint}/flights", available_now)
    q2 = _start(split.rejects.writeStream.format("parquet").option("path", f"{out}/rejects"),
                f"{checkpoint}/rejects", available_now)
    return [q1, q2]


def distinct_rows_stream(flights: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Pass each distinct flight row on once, remembering every row seen.

    What was seen has no time limit.  The checkpoint folder keeps a hash of each
    row, and the few rows whose hash came before are compared with those passed on.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        tables.append_unseen(batch, out, f"{checkpoint}/seen")

    return _start(data_rows(flights).writeStream.foreachBatch(record), f"{checkpoint}/stream", available_now)


OPTION_PARTS = "_option_parts"
# A minute before any flight.
LONG_AGO = -(2**40)
ASKED = ["origin", "dest", "carrier", "flight_num", "flight_date", "sched_dep_time"]
OPTION = ["option_carrier", "option_flight_num", "option_flight_date", "option_sched_dep_time", "wait_minutes"]


def rebooking_options(spark: SparkSession, root: str) -> DataFrame:
    """What the rebooking stream has written so far."""
    return tables.read_logged(spark, root, "options", tables.read_parts(spark, root, OPTION_PARTS)).select(*ASKED, *OPTION)


def rebooking_options_stream(flights: DataFrame, out: str, checkpoint: str, late_days: int = 7, hours: int = 72,
                             available_now: bool = False) -> StreamingQuery:
    """Match each cancelled flight with the completed ones on its route in the next ``hours``.

    A pair is written as soon as both flights have arrived, and a cancelled flight
    without any once none can come.  A flight is late, and left out, when one
    from more than ``late_days`` after it came in an earlier batch.  Each batch keeps
    only the flights that later ones could match or repeat, and logs them and its
    pairs in one row, so a batch that runs again after a stop counts once.  Read the
    results with :func:`rebooking_options`.
    """
    timed = with_flight_date(clean_flights(flights).rows.where(F.col("sched_dep_time").rlike(CLOCK_PATTERN)))
    status = status_of("cancelled", "diverted")
    # Two hashes stand for the other fields, to tell repeated rows from different flights.
    fields = [c for c in timed.columns if c != "flight_date"]
    arriving = timed.where(status != S.STATUS_DIVERTED).select(
        *ASKED, scheduled_moment("flight_date", "sched_dep_time").alias("moment"), (status == S.STATUS_CANCELLED).alias("gone"),
        row_hash(fields).alias("hash"), row_hash(fields, seed=1).alias("other_hash"),
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = tables.read_parts(spark, out, OPTION_PARTS)
        if not log.where(F.col("batch_id") == batch_id).isEmpty():
            return
        last = log.orderBy(F.col("batch_id").desc()).first()
        before = LONG_AGO
        if last:
            before = tables.read_part(spark, checkpoint, "until", last["part"]).first()["until"]
            kept = tables.read_part(spark, checkpoint, "kept", last["part"])
            batch = batch.where(F.col("moment") >= before).join(kept, ["hash", "other_hash"], "left_anti").select(batch.columns)
        part = tables.write_part(batch.distinct(), checkpoint, "arrived")
        known = tables.read_part(spark, checkpoint, "arrived", part).withColumns({"new": F.lit(True), "matched": F.lit(False)})
        until = known.agg(F.greatest(F.max("moment") - late_days * 1440, F.lit(before))).first()[0]
        if last:
            known = known.unionByName(kept.withColumn("new", F.lit(False)))

        pairs = options_within(known.where("gone"), known.where("not gone"), hours).where("new or option_new").select(*ASKED, *OPTION)
        tables.write_part(pairs, out, "options", part)
        route_times = ["origin", "dest", "flight_date", "sched_dep_time"]
        found = tables.read_part(spark, out, "options", part).select(*route_times).distinct().withColumn("found", F.lit(True))
        gone = known.where("gone").join(found, route_times, "left").withColumn("matched", F.col("matched") | F.col("found").isNotNull())
        # Flights still to come leave at ``until`` or later.
        open_from = until - hours * 60
        alone = gone.where(~F.col("matched") & (F.col("moment") < open_from)).select(*ASKED)
        tables.extend_part(spark.createDataFrame([], pairs.schema).unionByName(alone, allowMissingColumns=True), out, "options", part)
        keep = gone.where(F.col("moment") >= open_from).drop("found").unionByName(known.where(~F.col("gone") & (F.col("moment") >= until)))
        tables.write_part(keep.drop("new"), checkpoint, "kept", part)
        tables.write_part(spark.createDataFrame([(until,)], "until long"), checkpoint, "until", part)
        tables.log_part(spark, out, OPTION_PARTS, batch_id, part, None)

    return _start(arriving.writeStream.foreachBatch(record), f"{checkpoint}/stream", available_now)


DAY_PARTS = "_day_parts"


def daily_delays(spark: SparkSession, root: str, part: str) -> DataFrame:
    """The ``closed``, ``open`` or ``late`` days that the daily delay stream has written.

    ``closed`` days are final.  ``open`` ones may still grow, and ``late`` holds
    departures that came after their day was closed; together the three hold
    every completed departure with a date once.
    """
    log = tables.read_parts(spark, root, DAY_PARTS)
    days = tables.read_logged(spark, root, "closed" if part == "closed" else "days", log)
    if part == "open":
        until = log.agg(F.max("closed_until")).first()[0]
        days = days.where(~F.col("late") & (F.col("flight_date") >= F.lit(until)))
    elif part == "late":
        days = days.where("late")
    mean = (F.sum("minutes") / F.sum("flights")).cast("double").alias("mean_dep_delay")
    return days.groupBy("origin", "flight_date").agg(F.sum("flights").alias("flights"), mean)


def origin_daily_delays_stream(flights: DataFrame, root: str, checkpoint: str,
                               lateness_days: int = 3, available_now: bool = False) -> StreamingQuery:
    """Per origin and flight day, completed departures and mean departure delay.

    A day is closed once the latest date seen, but no date after today, is more
    than ``lateness_days`` past it.  Each batch writes its per-day sums and the
    days that it closes, and logs both in one row, so a batch that runs again
    after a stop counts once.  Read the results with :func:`daily_delays`.
    """
    completed = with_flight_date(completed_flights(flight_summary(clean_flights(flights).rows)))
    departures = completed.select("origin", "flight_date", "dep_delay")

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = tables.read_parts(spark, root, DAY_PARTS)
        if not log.where(F.col("batch_id") == batch_id).isEmpty():
            return
        before = log.agg(F.max("closed_until")).first()[0]
        late = F.lit(False) if before is None else F.col("flight_date") < F.lit(before)
        sums = batch.groupBy("origin", "flight_date").agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(F.greatest(F.col("dep_delay"), F.lit(0)).cast("long")).alias("minutes"),
        ).withColumn("late", late)
        part = tables.write_part(sums, root, "days")
        written = tables.read_part(spark, root, "days", part)
        seen = F.date_sub(F.least(F.max("flight_date"), F.current_date()), lateness_days)
        until = written.agg(F.greatest(seen, F.lit(before).cast("date"))).first()[0]
        if until is None:
            return
        days = written
        if before is not None:
            days = days.unionByName(tables.read_logged(spark, root, "days", log))
            days = days.where(F.col("flight_date") >= F.lit(before))
        closed = days.where(~F.col("late") & (F.col("flight_date") < F.lit(until)))
        closed = closed.groupBy("origin", "flight_date").agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
        tables.write_part(closed, root, "closed", part)
        tables.log_part(spark, root, DAY_PARTS, batch_id, part, until)

    return _start(departures.writeStream.foreachBatch(record), checkpoint, available_now)


def wait_all(queries) -> None:
    """Block until every query stops, raising the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
