"""Streaming jobs over the tables of a data folder.

Each job treats its table as the landing folder of a stream, runs the query
until everything that has arrived is processed, and returns the result as
written.  Checkpoints and outputs sit under the shared folder, keyed by the
data folder, so running a job again resumes from its checkpoint: nothing is
lost and nothing is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.operators.transforms import ITINERARY_COLUMNS
from aerolog.plans import inputs
from aerolog.plans.workspace import shared_dir
from aerolog.sinks import tables
from aerolog.sources.tables import TextFiles, table_path
from aerolog.streaming import queries as Q


def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    key = hashlib.sha1(str(data_dir).encode()).hexdigest()[:16]
    root = f"{shared_dir(spark)}/{name}/{key}"
    return f"{root}/out", f"{root}/checkpoint"


def _source(spark: SparkSession, data_dir: str | TextFiles, name: str, schema) -> DataFrame:
    if isinstance(data_dir, TextFiles):
        return data_dir.read(spark, name, stream=True)
    # A glob over the table's files: new files landing beside it are picked up.
    return Q.read_stream(spark, f"{table_path(data_dir, name)}*", schema)


def stream_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously export delayed long flights as comma-joined lines."""
    out, ck = _stream_dirs(spark, "stream_delayed_flights", data_dir)
    Q.wait_all(Q.delayed_flights_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA), out, ck, available_now=True
    ))
    lines = spark.read.option("lineSep", "\n").text(f"{out}/lines")
    fields = F.split(F.col("value"), ",", -1)
    return lines.select(*[F.get(fields, i).alias(c) for i, c in enumerate(ITINERARY_COLUMNS)])


def stream_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality kept up to date as flight rows stream in."""
    out, ck = _stream_dirs(spark, "stream_monthly_punctuality", data_dir)
    Q.wait_all(Q.monthly_punctuality_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA), out, ck, available_now=True
    ))
    return tables.read_current(spark, out)


def stream_carrier_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier disruption rates kept up to date, labelled from the static lookup."""
    out, ck = _stream_dirs(spark, "stream_carrier_disruption", data_dir)
    Q.wait_all(Q.carrier_disruption_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA),
        inputs.carriers(spark, data_dir), out, ck, available_now=True,
    ))
    return tables.read_current(spark, out)


def stream_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank log line counts kept up to date."""
    out, ck = _stream_dirs(spark, "stream_line_counts", data_dir)
    Q.wait_all(Q.line_counts_stream(
        _source(spark, data_dir, "text_lines", Q.LINE_TABLE_SCHEMA), out, ck, available_now=True
    ))
    return tables.read_latest(spark, out, ["line"])


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight lines parsed and written once each as they land."""
    out, ck = _stream_dirs(spark, "stream_delivery_ingest", data_dir)
    Q.wait_all(Q.delivery_ingest_stream(
        _source(spark, data_dir, "flight_lines", Q.LINE_TABLE_SCHEMA), out, ck, available_now=True
    ))
    return spark.read.parquet(f"{out}/flights")


def stream_distinct_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight row of the stream, passed on once."""
    out, ck = _stream_dirs(spark, "stream_distinct_flight_rows", data_dir)
    Q.wait_all(Q.distinct_rows_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA), out, ck, available_now=True
    ))
    return spark.read.parquet(out)


def stream_origin_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and day, completed departures and mean delay, once a day is closed.

    Departures that arrive later than that are kept apart, in the ``late`` part.
    """
    out, ck = _stream_dirs(spark, "stream_origin_daily_delays", data_dir)
    Q.wait_all(Q.origin_daily_delays_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA), out, ck, available_now=True
    ))
    return Q.daily_delays(spark, out, "closed")


def stream_rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled flight with the later flights that its passengers could take."""
    out, ck = _stream_dirs(spark, "stream_rebooking_options", data_dir)
    Q.wait_all(Q.rebooking_options_stream(
        _source(spark, data_dir, "flights", S.RAW_FLIGHT_SCHEMA), out, ck, available_now=True
    ))
    return Q.rebooking_options(spark, out)
