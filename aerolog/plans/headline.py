"""The headline jobs: typed views of the flights, the five flight analyses,
line counts, the delayed-flight export and the labelled reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators import joins, lines, punctuality, transforms
from aerolog.plans import inputs
from aerolog.plans.workspace import fresh_path, int_setting
from aerolog.sinks import reports, text
from aerolog.sources import lookups
from aerolog.sources.text import log_lines


# Typed views -----------------------------------------------------------------

def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight history: integer delays and dates, boolean flags, padded times.

    Cut-off rows are written with their reason to a reject folder.
    """
    split = transforms.clean_flights(inputs.raw_flights(spark, data_dir))
    split.rejects.write.mode("errorifexists").parquet(fresh_path(spark, "clean_flights") + "/rejects")
    return split.rows


def flight_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight as ten itinerary text fields."""
    raw = inputs.raw_flights(spark, data_dir)
    return transforms.flight_itinerary(transforms.itinerary_rows(raw).rows)


def flight_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itinerary fields with a two-digit month and the raw flags and carrier."""
    return inputs.operations(inputs.raw_flights(spark, data_dir))


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts, integer delays, airports, carrier and status per flight."""
    return inputs.summary(spark, data_dir)


def flights_with_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights with their distance band 0-3."""
    return inputs.banded(spark, data_dir)


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of flights neither cancelled nor diverted."""
    return inputs.completed(spark, data_dir)


def clean_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier lookup as code and name, header row dropped."""
    return lookups.clean_carriers(inputs.carriers(spark, data_dir))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport lookup as code, name, place and coordinates."""
    return lookups.clean_airports(inputs.airports(spark, data_dir))


def flights_with_carrier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights labelled with their carrier's name (null when unknown)."""
    return joins.with_carrier_name(inputs.typed(spark, data_dir), inputs.carriers(spark, data_dir))


def flights_with_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight summaries with the origin airport's name and coordinates."""
    return joins.with_origin_airport(inputs.summary(spark, data_dir), inputs.airports(spark, data_dir))


# Analyses --------------------------------------------------------------------

def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six outcome rates per calendar month, years pooled."""
    return punctuality.monthly_punctuality(inputs.operations(inputs.raw_flights(spark, data_dir)))


def carrier_distance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's flights per distance band."""
    return punctuality.carrier_distance_mix(inputs.banded(spark, data_dir))


def distance_band_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and on-time arrival shares per distance band."""
    return punctuality.distance_band_lateness(inputs.banded(spark, data_dir))


def carrier_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation and diversion rates per carrier code, with its name."""
    return punctuality.carrier_disruption(
        inputs.summary(spark, data_dir), inputs.carriers(spark, data_dir)
    )


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays of completed flights per origin airport."""
    return punctuality.airport_delays(
        inputs.completed(spark, data_dir), inputs.airports(spark, data_dir)
    )


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct non-blank log line."""
    return lines.line_counts(log_lines(inputs.text_lines(spark, data_dir)))


# Exports and reports ---------------------------------------------------------

def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def delayed_flights_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write comma-joined itineraries of delayed long flights to a new folder.

    Thresholds come from ``spark.aerolog.delayOver`` and
    ``spark.aerolog.distanceOver`` (both 1 unless set at launch).  Rows
    shorter than 19 fields are written with their reason to a reject folder.
    The returned DataFrame is the exported rows as columns.
    """
    delay_over = int_setting(spark, "spark.aerolog.delayOver", 1)
    distance_over = int_setting(spark, "spark.aerolog.distanceOver", 1)
    split = transforms.delayed_flights(inputs.raw_flights(spark, data_dir), delay_over, distance_over)
    out = out or fresh_path(spark, "delayed_flights_export")
    text.write_delimited(split.rows, f"{out}/lines")
    split.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return split.rows


def _report(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, layout: str, out: str | None) -> DataFrame:
    """Write a report to ``out``, a new folder: ``lines`` as text, ``rejects`` with their reason."""
    out = out or fresh_path(spark, name)
    reports.write_report(rows, f"{out}/lines", layout)
    rejects = transforms.clean_flights(inputs.raw_flights(spark, data_dir)).rejects
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return _written_lines(spark, f"{out}/lines")


def monthly_punctuality_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled monthly punctuality lines, ascending by month, in a new folder."""
    monthly = monthly_punctuality(spark, data_dir)
    return _report(spark, data_dir, "monthly_punctuality_report", monthly, "monthly", out)


def carrier_distance_mix_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled distance-mix lines per carrier, ascending by code."""
    mix = carrier_distance_mix(spark, data_dir)
    return _report(spark, data_dir, "carrier_distance_mix_report", mix, "distance_mix", out)


def distance_band_lateness_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled lateness lines per distance band, ascending by band."""
    late = distance_band_lateness(spark, data_dir)
    return _report(spark, data_dir, "distance_band_lateness_report", late, "lateness", out)


def _known_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    found = lookups.carrier_lookup(inputs.carriers(spark, data_dir)).select(
        "carrier", F.lit(True).alias("found")
    )
    per_code = carrier_disruption(spark, data_dir)
    return per_code.join(joins.sized_broadcast(found), "carrier", "left").withColumn(
        "known", F.coalesce(F.col("found"), F.lit(False))
    )


def carrier_disruption_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled disruption lines per flying carrier code, ascending by code."""
    rows = _known_carriers(spark, data_dir)
    return _report(spark, data_dir, "carrier_disruption_report", rows, "disruption", out)


def _known_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    found = lookups.airport_lookup(inputs.airports(spark, data_dir)).select(
        F.col("iata").alias("origin"), F.lit(True).alias("found")
    )
    delays = airport_delays(spark, data_dir)
    return delays.join(joins.sized_broadcast(found), "origin", "left").withColumn(
        "known", F.coalesce(F.col("found"), F.lit(False))
    )


def airport_delay_report_labelled(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled airport delay lines, ascending by origin code, in one file."""
    rows = _known_origins(spark, data_dir)
    return _report(spark, data_dir, "airport_delay_report_labelled", rows, "airport_labelled", out)


def airport_delay_report_plain(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Plain airport delay lines, ascending by origin code, in one file."""
    rows = _known_origins(spark, data_dir)
    return _report(spark, data_dir, "airport_delay_report_plain", rows, "airport_plain", out)


def line_count_export(spark: SparkSession, data_dir: str, files: int | None = None, out: str | None = None) -> DataFrame:
    """Write 'line TAB count' text, each part file sorted by line.

    Distinct lines grow with the logs, so the output is range-partitioned
    into ``files`` parts (the session's shuffle partitions by default).

    Returns the counts read back from the written files; the count is the
    text after the last tab, since a line may itself contain tabs.
    """
    counts = line_counts(spark, data_dir)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (out or fresh_path(spark, "line_count_export")) + "/lines"
    ordered = text.order_for_output(counts, "line", files=files)
    text.write_delimited(ordered, out, sep="\t")
    written = _written_lines(spark, out)
    return written.select(
        F.regexp_extract("line", r"(?s)\A(.*)\t[0-9]+\z", 1).alias("line"),
        F.regexp_extract("line", r"\t([0-9]+)\z", 1).cast("long").alias("occurrences"),
    )
