"""Streaming jobs and history tables: same results as the batch jobs, across
restarts, arrivals in several files and stops between steps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.operators.quality import count_hashes
from aerolog.plans import headline as H
from aerolog.plans import streams as ST
from aerolog.plans import tables as T
from aerolog.sinks import tables as tbl
from aerolog.sources.delivery import delivered_flights
from aerolog.streaming import queries as Q
from conftest import data_dir, same_rows


def _land_in_parts(spark, src: str, dest: str, parts: int) -> list[str]:
    """Split a table into ``parts`` Parquet files under ``dest`` (one per batch)."""
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64(*spark.read.parquet(src).columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_jobs_equal_batch_jobs(spark):
    d = data_dir("sf0.001")
    pairs = [
        (ST.stream_monthly_punctuality, H.monthly_punctuality),
        (ST.stream_carrier_disruption, H.carrier_disruption),
        (ST.stream_line_counts, H.line_counts),
        (ST.stream_delayed_flights, H.delayed_flights_export),
        (ST.stream_delivery_ingest, T.ingest_flight_delivery),
    ]
    for stream_job, batch_job in pairs:
        first = stream_job(spark, d)
        expected = batch_job(spark, d).collect()
        same_rows(first.collect(), expected)
        # Running again resumes from the checkpoint: nothing is counted twice.
        same_rows(stream_job(spark, d).collect(), expected)


def test_distinct_rows_stream(spark):
    d = data_dir("odd")
    got = ST.stream_distinct_flight_rows(spark, d)
    raw = spark.read.parquet(os.path.join(d, "flights.parquet"))
    expected = raw.where(F.lower("year") != "year").distinct()
    same_rows(got.collect(), expected.collect())
    same_rows(ST.stream_distinct_flight_rows(spark, d).collect(), expected.collect())


def test_streams_over_batches_and_restarts(spark, scratch_dir):
    d = data_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    parts = _land_in_parts(spark, os.path.join(d, "flights.parquet"), landing, 3)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    dist_out, dist_ck = os.path.join(scratch_dir, "dist"), os.path.join(scratch_dir, "dist_ck")
    # Files arrive one by one; the query is stopped and restarted after each.
    for i in range(len(parts)):
        source = Q.read_stream(spark, os.path.join(landing, f"part[0-{i}]"), S.RAW_FLIGHT_SCHEMA)
        Q.wait_all(Q.monthly_punctuality_stream(source, out, ck, available_now=True))
        Q.wait_all(Q.distinct_rows_stream(source, dist_out, dist_ck, available_now=True))
    same_rows(tbl.read_current(spark, out).collect(), H.monthly_punctuality(spark, d).collect())
    raw = spark.read.parquet(os.path.join(d, "flights.parquet"))
    same_rows(spark.read.parquet(dist_out).collect(), raw.where(F.lower("year") != "year").distinct().collect())


def test_line_count_changes_over_batches(spark, scratch_dir):
    d = data_dir("odd")
    landing = os.path.join(scratch_dir, "logs")
    parts = _land_in_parts(spark, os.path.join(d, "text_lines.parquet"), landing, 3)
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "counts_ck")
    for i in range(len(parts)):
        source = Q.read_stream(spark, os.path.join(landing, f"part[0-{i}]"), Q.LINE_TABLE_SCHEMA)
        Q.wait_all(Q.line_counts_stream(source, out, ck, available_now=True))
    same_rows(tbl.read_latest(spark, out, ["line"]).collect(), H.line_counts(spark, d).collect())


def test_origin_daily_delays_emit_closed_days(spark):
    d = data_dir("sf0.001")
    got = ST.stream_origin_daily_delays(spark, d).collect()
    assert got, "closed days are emitted"
    keys = [(r.origin, r.flight_date) for r in got]
    assert len(keys) == len(set(keys))
    assert all(r.flights >= 1 and r.mean_dep_delay >= 0 for r in got)


def test_history_append_is_exactly_once(spark, scratch_dir):
    d = data_dir("odd")
    root = os.path.join(scratch_dir, "history")
    flights = spark.read.parquet(os.path.join(d, "flights.parquet"))
    lines = spark.read.parquet(os.path.join(d, "flight_lines.parquet"))
    expected = flights.select(*S.FLIGHT_FIELDS).unionByName(delivered_flights(lines)).collect()
    T.start_history(spark, root, flights)
    # A run that stopped after writing its data but before logging its files.
    first_file = lines.select(F.min("file_name")).first()[0]
    partial = lines.where(F.col("file_name") == first_file)
    delivered_flights(partial).write.parquet(os.path.join(root, "data", "batch=stopped"))
    T.append_delivery(spark, root, partial)
    T.append_delivery(spark, root, lines)
    T.append_delivery(spark, root, lines)
    T.start_history(spark, root, flights)
    same_rows(T.read_history(spark, root).collect(), expected)


def test_history_table_rewrites_whole(spark):
    d = data_dir("sf0.001")
    first = T.flight_history_table(spark, d).collect()
    second = T.flight_history_table(spark, d)
    same_rows(second.collect(), first)
    same_rows(first, H.clean_flights(spark, d).collect())


def test_origin_daily_delays_match_completed_days(spark):
    d = data_dir("sf0.01")
    got = {(r.origin, r.flight_date): (r.flights, r.mean_dep_delay) for r in ST.stream_origin_daily_delays(spark, d).collect()}
    from aerolog.operators.timeseries import with_flight_date
    from aerolog.plans import inputs

    days = with_flight_date(inputs.completed(spark, d)).groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.greatest("dep_delay", F.lit(0))).alias("m")
    )
    batch = {(r.origin, r.flight_date): (r.n, r.m) for r in days.collect()}
    # Every emitted day is a real (origin, day) with the batch values; in one
    # batch only the days within the watermark delay of the last date stay open.
    assert got and set(got) <= set(batch)
    for key, (n, m) in got.items():
        assert n == batch[key][0] and abs(m - batch[key][1]) < 1e-9
    last = max(k[1] for k in batch)
    assert all(k in got for k in batch if (last - k[1]).days > 3)


def test_unseen_rows_are_appended_once_after_a_stop(spark, scratch_dir):
    out, seen = f"{scratch_dir}/out", f"{scratch_dir}/seen"
    frame = lambda *rows: spark.createDataFrame(rows, "x string, y string")
    first, second = frame(("a", None), (None, "a"), ("a", None)), frame(("a", None), ("b", ""), ("c", "c"), ("c", "c"))
    tbl.append_unseen(first, out, seen)
    # A run that stopped after it had kept its hashes and written one of its rows.
    tbl.write_part(count_hashes(second), seen, "hashes")
    frame(("b", "")).write.mode("append").parquet(out)
    for rows in (second, second, first):
        tbl.append_unseen(rows, out, seen)
    same_rows(spark.read.parquet(out).collect(), [("a", None), (None, "a"), ("b", ""), ("c", "c")])


def test_written_rows_are_read_again_only_for_hashes_that_came_before(spark, scratch_dir, monkeypatch):
    out, seen = f"{scratch_dir}/out", f"{scratch_dir}/seen"
    frame = lambda *rows: spark.createDataFrame(rows, "x string, y string")
    searched = []
    split = tbl.split_by_hash
    monkeypatch.setattr(tbl, "split_by_hash", lambda rows, hashes: searched.append(hashes.count()) or split(rows, hashes))
    tbl.append_unseen(frame(("a", None), (None, None), (None, None)), out, seen)
    tbl.append_unseen(frame(("b", ""), ("b", ""), ("b", None)), out, seen)
    assert searched == [1, 1]
    tbl.append_unseen(frame(("c", "c"), ("c", "c"), (None, None), ("a", "")), out, seen)
    assert searched == [1, 1, 2, 1]
    same_rows(spark.read.parquet(out).collect(), [("a", None), (None, None), ("b", ""), ("b", None), ("c", "c"), ("a", "")])
