"""Readers of the flight history, deliveries, lookups and logs."""

from aerolog.sources.tables import read_table
from aerolog.sources.flights import data_rows, read_flights, split_cut_off, Split
from aerolog.sources.lookups import (
    read_airports,
    read_carriers,
    clean_carriers,
    clean_airports,
    carrier_lookup,
    airport_lookup,
)
from aerolog.sources.delivery import parse_delivery, classify_lines
from aerolog.sources.text import read_lines, log_lines

__all__ = [
    "read_table", "data_rows", "read_flights", "split_cut_off", "Split",
    "read_carriers", "read_airports",
    "clean_carriers", "clean_airports", "carrier_lookup", "airport_lookup",
    "parse_delivery", "classify_lines", "read_lines", "log_lines",
]
