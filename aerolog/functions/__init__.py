"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from aerolog.functions.columns import (
    flag_set,
    int_or_null,
    int_or_zero,
    is_blank,
    is_integer_text,
    pad_left,
    row_hash,
    status_of,
    distance_band_of,
    calendar_date,
    clock_minutes,
)
from aerolog.functions.formats import (
    java_double_text,
    four_decimals,
)

__all__ = [
    "flag_set", "int_or_null", "int_or_zero", "is_blank", "is_integer_text",
    "pad_left", "row_hash", "status_of", "distance_band_of", "calendar_date",
    "clock_minutes", "java_double_text", "four_decimals",
]
