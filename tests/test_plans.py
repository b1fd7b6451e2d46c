"""Physical plans have the intended shape: narrow exports, broadcast lookups,
pushed-down filters and no Python UDFs."""

from __future__ import annotations

import pytest

from aerolog.operators import transforms
from aerolog.plans import analyses as A
from aerolog.plans import headline as H
from aerolog.plans import inputs
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delayed_flights_has_no_shuffle(spark):
    raw = inputs.raw_flights(spark, data_dir("sf0.001"))
    p = plan(transforms.delayed_flights(raw).rows)
    assert "Exchange" not in p
    assert "PushedFilters" in p or "FileScan" in p


def test_headline_aggregates_are_partial_then_final(spark):
    p = plan(H.monthly_punctuality(spark, data_dir("sf0.001")))
    assert p.count("HashAggregate") >= 2


@pytest.mark.parametrize("job", [H.flights_with_carrier_name, H.flights_with_origin_airport, H.carrier_disruption, H.airport_delays])
def test_lookups_are_broadcast(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in plan(df) or "BroadcastExchange" in plan(df)


@pytest.mark.parametrize("job", [H.monthly_punctuality, A.hub_connection_counts, A.flight_field_profile, H.line_counts, A.log_word_counts])
def test_no_python_udfs(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark):
    df = H.line_counts(spark, data_dir("sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "file_name" not in p.split("ReadSchema")[1].split("\n")[0]
