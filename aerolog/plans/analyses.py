"""Jobs of the wider analysis set: data quality, routes, carriers, days,
aircraft and logs.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.operators import carriers as C
from aerolog.operators import lines as L
from aerolog.operators import punctuality as P
from aerolog.operators import quality as Q
from aerolog.operators import routes as R
from aerolog.operators import schedules as H
from aerolog.operators import timeseries as T
from aerolog.operators.transforms import with_distance_band
from aerolog.plans import inputs
from aerolog.plans.workspace import fresh_path
from aerolog.sources import lookups
from aerolog.sources.flights import data_rows, split_cut_off
from aerolog.sources.text import log_lines


# Data quality ----------------------------------------------------------------

def flight_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, 'NA', empty, unparseable and distinct counts of every flight field."""
    return Q.flight_field_profile(data_rows(inputs.raw_flights(spark, data_dir)))


def repeated_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows occurring more than once, with their number of copies.

    The deduplicated table (each distinct row once, with its ``copies``) is
    written first, and the repeated rows are read back from it.
    """
    rows = data_rows(inputs.raw_flights(spark, data_dir))
    out = fresh_path(spark, "deduplicated_flights")
    Q.row_copies(rows, fresh_path(spark, "repeated_hashes")).write.mode("errorifexists").parquet(out)
    return Q.repeated_only(spark.read.parquet(out))


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight codes with no row in the carrier or airport lookup."""
    rows = data_rows(inputs.raw_flights(spark, data_dir))
    return Q.unmatched_lookup_codes(
        rows,
        lookups.clean_carriers(inputs.carriers(spark, data_dir)),
        lookups.clean_airports(inputs.airports(spark, data_dir)),
    )


def repeated_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes occurring on several rows of the carrier or airport lookup."""
    return Q.repeated_lookup_codes(
        lookups.clean_carriers(inputs.carriers(spark, data_dir)),
        lookups.clean_airports(inputs.airports(spark, data_dir)),
    )


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line accounting of every delivered flight file."""
    return Q.delivery_file_summary(inputs.flight_lines(spark, data_dir))


# Routes and airports ---------------------------------------------------------

def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and mean delays per directed route."""
    return R.route_delays(inputs.summary(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty routes with the most flights."""
    return R.busiest_routes(inputs.summary(spark, data_dir), k=20)


def most_delayed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busy origins with the highest mean departure delay."""
    delays = P.airport_delays(inputs.completed(spark, data_dir), inputs.airports(spark, data_dir))
    return R.most_delayed_origins(delays, k=10, min_flights=1000)


def carrier_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin."""
    return R.carrier_share_by_origin(inputs.summary(spark, data_dir))


def destination_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of completed flights per destination airport."""
    return R.destination_arrival_delays(inputs.completed(spark, data_dir), inputs.airports(spark, data_dir))


def state_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed departures and mean departure delay per origin state."""
    return R.state_departure_delays(inputs.completed(spark, data_dir), inputs.airports(spark, data_dir))


def airport_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport code, with its name."""
    return R.airport_traffic_summary(inputs.summary(spark, data_dir), inputs.airports(spark, data_dir))


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported route distances against great-circle distances."""
    return R.route_distance_check(inputs.typed(spark, data_dir), inputs.airports(spark, data_dir))


# Carriers --------------------------------------------------------------------

def carrier_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per carrier and month of each year."""
    return C.carrier_monthly_punctuality(inputs.summary(spark, data_dir))


def departure_hour_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality by scheduled departure hour."""
    return C.departure_hour_punctuality(inputs.typed(spark, data_dir))


def day_of_week_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six punctuality rates per day of the week."""
    return P.outcome_rates_by(inputs.typed(spark, data_dir), "day_of_week")


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per carrier and cancellation code."""
    return C.cancellation_reasons(inputs.typed(spark, data_dir))


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay minutes per carrier and cause."""
    return C.delay_cause_minutes(inputs.typed(spark, data_dir))


def carrier_monthly_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by mean arrival delay within each month."""
    return C.carrier_monthly_delay_rank(inputs.completed(spark, data_dir))


def carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact arrival-delay percentiles per carrier."""
    return C.carrier_delay_percentiles(inputs.completed(spark, data_dir))


def carrier_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly flights and cancellation rate per carrier with year-on-year change."""
    return C.carrier_yearly_trend(inputs.summary(spark, data_dir))


def clock_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the departure delay disagrees with the clock times."""
    return C.clock_time_consistency(split_cut_off(inputs.raw_flights(spark, data_dir)).rows)


def lateness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lateness per carrier and band with subtotals."""
    return C.lateness_rollup(inputs.banded(spark, data_dir))


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates over every subset of carrier, month and band."""
    return C.punctuality_cube(with_distance_band(inputs.typed(spark, data_dir, keep_raw=["month"])))


# Days and aircraft -----------------------------------------------------------

def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and diversions for every day of the span."""
    return T.daily_flight_counts(inputs.summary(spark, data_dir))


def origin_rolling_week_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day mean departure delay per origin and date."""
    return T.origin_rolling_week_delay(inputs.completed(spark, data_dir))


def origin_delay_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days far above an origin's usual mean departure delay."""
    return T.origin_delay_anomaly_days(inputs.completed(spark, data_dir))


def aircraft_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed leg of an aircraft with its previous leg that day."""
    return T.aircraft_delay_propagation(inputs.typed(spark, data_dir))


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-carrier connections of 30 to 120 minutes per airport."""
    return T.hub_connection_counts(inputs.typed(spark, data_dir))


def tail_number_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, carriers and date range per tail number."""
    return T.tail_number_activity(inputs.typed(spark, data_dir))


# Logs ------------------------------------------------------------------------

def top_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent non-blank log lines."""
    return L.top_lines(L.line_counts(log_lines(inputs.text_lines(spark, data_dir))), k=20)


def log_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences across all log lines."""
    return L.word_counts(log_lines(inputs.text_lines(spark, data_dir)))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out and taxi-in minutes of completed flights per airport."""
    return R.taxi_times_by_airport(inputs.typed(spark, data_dir))


def monthly_delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delay-cause minutes per cause and calendar month."""
    return C.monthly_delay_cause_shares(inputs.typed(spark, data_dir))


def carrier_hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl concentration of each carrier's departures over origins."""
    return C.carrier_hub_concentration(inputs.summary(spark, data_dir))


# Schedules -------------------------------------------------------------------

def cancelled_flight_next_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled flight with the next completed flight on its route."""
    return H.cancelled_flight_next_service(inputs.typed(spark, data_dir))


def delay_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's runs of late arrivals within a day, by the flight that began them."""
    return H.delay_chain_roots(inputs.typed(spark, data_dir))


def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft on the ground at once per airport, and when."""
    return H.peak_aircraft_on_ground(inputs.typed(spark, data_dir))


def carrier_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that each carrier opened or dropped from one year to the next."""
    return R.carrier_route_changes(inputs.summary(spark, data_dir))


def punctuality_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each carrier and origin did to the yearly change in late arrivals."""
    return C.punctuality_change_drivers(inputs.summary(spark, data_dir))
