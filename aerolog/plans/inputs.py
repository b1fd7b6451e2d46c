"""Typed inputs shared by the jobs, built from the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.operators.transforms import (
    clean_flights,
    completed_flights,
    flight_operations,
    flight_summary,
    with_distance_band,
)
from aerolog.sources.flights import split_cut_off
from aerolog.sources.tables import read_table


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carriers")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def typed(spark: SparkSession, data_dir: str, keep_raw=()) -> DataFrame:
    """clean_flights rows of the history (cut-off rows left out).

    ``keep_raw`` names fields also kept as their text as read, ``raw_<name>``.
    """
    return clean_flights(raw_flights(spark, data_dir), keep_raw).rows


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_summary(typed(spark, data_dir))


def completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_flights(summary(spark, data_dir))


def banded(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distance_band(typed(spark, data_dir))


def operations(raw: DataFrame) -> DataFrame:
    """flight_operations rows of complete (24-field) data rows."""
    return flight_operations(split_cut_off(raw).rows)
