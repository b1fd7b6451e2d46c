"""Laws that hold whatever the data: rates sum to one, totals add up, joins
keep row counts, and results do not depend on partitioning or file layout."""

from __future__ import annotations

import glob
import math
import os

import pytest

from aerolog.operators import punctuality as P
from aerolog.plans import headline as H
from aerolog.plans import inputs
from aerolog.sinks.text import order_for_output, write_delimited
from conftest import data_dir, same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcome_rates_sum_to_one_and_totals_add_up(spark, folder):
    d = data_dir(folder)
    n = inputs.summary(spark, d).count()
    rows = H.monthly_punctuality(spark, d).collect()
    assert sum(r.total_flights for r in rows) == n
    for r in rows:
        assert math.isclose(r.cancelled_rate + r.diverted_rate + r.dep_on_time_rate + r.dep_delayed_rate, 1.0)
        assert math.isclose(r.cancelled_rate + r.diverted_rate + r.arr_on_time_rate + r.arr_delayed_rate, 1.0)
    mix = H.carrier_distance_mix(spark, d).collect()
    assert sum(r.total_flights for r in mix) == n
    for r in mix:
        assert math.isclose(r.share_under_200 + r.share_200_400 + r.share_401_800 + r.share_over_800, 1.0)
    late = H.distance_band_lateness(spark, d).collect()
    assert sum(r.total_flights for r in late) == n
    assert all(math.isclose(r.late_rate + r.on_time_rate, 1.0) for r in late)
    assert sum(r.total_flights for r in H.carrier_disruption(spark, d).collect()) == n
    completed = inputs.completed(spark, d).count()
    assert sum(r.total_flights for r in H.airport_delays(spark, d).collect()) == completed


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookup_joins_keep_row_counts(spark, folder):
    d = data_dir(folder)
    assert H.flights_with_carrier_name(spark, d).count() == inputs.typed(spark, d).count()
    assert H.flights_with_origin_airport(spark, d).count() == inputs.summary(spark, d).count()


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    ops = inputs.operations(inputs.raw_flights(spark, d))
    one = P.monthly_punctuality(ops.coalesce(1)).collect()
    many = P.monthly_punctuality(ops.repartition(13)).collect()
    same_rows(one, many)


def test_ordered_output_is_sorted_within_and_across_files(spark, scratch_dir):
    counts = H.line_counts(spark, data_dir("sf0.01"))
    out = os.path.join(scratch_dir, "ordered")
    write_delimited(order_for_output(counts, "line", files=4), out, sep="\t")
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) > 1
    previous_last = None
    for part in parts:
        with open(part, "rb") as fh:
            keys = [line.rsplit(b"\t", 1)[0] for line in fh.read().split(b"\n") if line]
        assert keys == sorted(keys)
        if keys and previous_last is not None:
            assert previous_last < keys[0]
        if keys:
            previous_last = keys[-1]
