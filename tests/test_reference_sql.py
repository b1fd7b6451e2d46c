"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from aerolog.plans import headline as H
from aerolog.plans import reference_sql as R
from conftest import data_dir, duck, same_rows

CASES = [
    (H.clean_flights, R.CLEAN_FLIGHTS_SQL),
    (H.flight_itinerary, R.FLIGHT_ITINERARY_SQL),
    (H.flight_operations, R.FLIGHT_OPERATIONS_SQL),
    (H.flight_summary, R.FLIGHT_SUMMARY_SQL),
    (H.flights_with_distance_band, R.FLIGHTS_WITH_DISTANCE_BAND_SQL),
    (H.completed_flights, R.COMPLETED_FLIGHTS_SQL),
    (H.clean_carriers, R.CLEAN_CARRIERS_SQL),
    (H.clean_airports, R.CLEAN_AIRPORTS_SQL),
    (H.flights_with_carrier_name, R.FLIGHTS_WITH_CARRIER_NAME_SQL),
    (H.flights_with_origin_airport, R.FLIGHTS_WITH_ORIGIN_AIRPORT_SQL),
    (H.monthly_punctuality, R.MONTHLY_PUNCTUALITY_SQL),
    (H.carrier_distance_mix, R.CARRIER_DISTANCE_MIX_SQL),
    (H.distance_band_lateness, R.DISTANCE_BAND_LATENESS_SQL),
    (H.carrier_disruption, R.CARRIER_DISRUPTION_SQL),
    (H.airport_delays, R.AIRPORT_DELAYS_SQL),
    (H.line_counts, R.LINE_COUNTS_SQL),
    (H.delayed_flights_export, R.DELAYED_FLIGHTS_EXPORT_SQL),
    (H.monthly_punctuality_report, R.MONTHLY_PUNCTUALITY_REPORT_SQL),
    (H.carrier_distance_mix_report, R.CARRIER_DISTANCE_MIX_REPORT_SQL),
    (H.distance_band_lateness_report, R.DISTANCE_BAND_LATENESS_REPORT_SQL),
    (H.carrier_disruption_report, R.CARRIER_DISRUPTION_REPORT_SQL),
    (H.airport_delay_report_labelled, R.AIRPORT_DELAY_REPORT_LABELLED_SQL),
    (H.airport_delay_report_plain, R.AIRPORT_DELAY_REPORT_PLAIN_SQL),
    (H.line_count_export, R.LINE_COUNT_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    got = job(spark, data_dir(folder))
    expected = duck(data_dir(folder)).execute(sql)
    names = [d[0] for d in expected.description]
    assert got.columns == names
    same_rows(got.collect(), expected.fetchall())
