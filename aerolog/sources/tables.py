"""Locating the tables of a data folder, or the text files that stand for them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolog.sources.flights import read_flight_fields
from aerolog.sources.lookups import read_airports, read_carriers
from aerolog.sources.text import read_lines


@dataclass(frozen=True)
class TextFiles:
    """Paths (files, folders or globs) of text files to read instead of tables.

    Any job takes this in place of its data folder.  Flight lines are split at
    every comma; missing fields are null, so cut-off and blank lines are
    rejected by the same rule as in the tables.  A line ends in LF, CR or CRLF.
    """

    flights: str | None = None
    carriers: str | None = None
    airports: str | None = None
    text_lines: str | None = None
    flight_lines: str | None = None

    def read(self, spark: SparkSession, name: str, stream: bool = False) -> DataFrame:
        path = getattr(self, name, None)
        if not path:
            raise ValueError(f"this job needs the text files of {name}")
        if name == "carriers":
            return read_carriers(spark, path)
        if name == "airports":
            return read_airports(spark, path)
        return read_flight_fields(spark, path, stream) if name == "flights" else read_lines(spark, path, stream)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | TextFiles, name: str) -> DataFrame:
    """Read one table of a data folder, or the text files given for it."""
    if isinstance(data_dir, TextFiles):
        return data_dir.read(spark, name)
    return spark.read.parquet(table_path(data_dir, name))
