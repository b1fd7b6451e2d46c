"""Per-row column expressions.

The source files write numbers loosely (``NA``, `` 5``, ``5.0``, ``+7``,
overflowing values), so each numeric field is guarded by an exact pattern
before it is cast: only ASCII ``[+-]?digits`` within 32-bit range counts as a
number.  Everything here stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog import schema as S

# A whole-field ASCII integer, optionally signed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Characters up to U+0020 count as blank, as Java's String.trim treats them.
NON_BLANK_PATTERN = r"[^\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text is an ASCII integer (sign allowed, no blanks)."""
    return _col(c).rlike(INTEGER_PATTERN)


def int_or_null(c) -> Column:
    """The 32-bit value of an integer text, null for anything else."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def int_or_zero(c) -> Column:
    """The 32-bit value of an integer text, 0 for anything else (NA, null, 5.0)."""
    return F.coalesce(int_or_null(c), F.lit(0))


def flag_set(c) -> Column:
    """A 0/1 flag is set only when it parses to exactly 1 (so '2' is not)."""
    return int_or_zero(c) == 1


def pad_left(c, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters without ever cutting longer text.

    Spark's ``lpad`` truncates values longer than the width, so it is applied
    only to shorter ones; 'NA' becomes '00NA' and '12345' stays as it is.
    """
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_blank(c) -> Column:
    """True when every character is at most U+0020 (empty lines included)."""
    return ~_col(c).rlike(NON_BLANK_PATTERN)


def status_of(cancelled, diverted) -> Column:
    """Flight status: 1 cancelled, else 2 diverted, else 0 (cancelled wins)."""
    return (
        F.when(_col(cancelled), F.lit(S.STATUS_CANCELLED))
        .when(_col(diverted), F.lit(S.STATUS_DIVERTED))
        .otherwise(F.lit(S.STATUS_COMPLETED))
    )


def distance_band_of(distance) -> Column:
    """Distance band 0-3; 200 falls in band 1, while 400 and 800 stay below."""
    d = _col(distance)
    return (
        F.when(d < S.BAND_LOW_BELOW, F.lit(0))
        .when(d <= S.BAND_MID_UPTO, F.lit(1))
        .when(d <= S.BAND_HIGH_UPTO, F.lit(2))
        .otherwise(F.lit(3))
    )


def calendar_date(year, month, day) -> Column:
    """The date of three integer parts, null unless they form a real date
    of the years 1 to 9999."""
    y = _col(year)
    stamp = F.try_make_timestamp_ntz(y, _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0))
    return F.when((y >= 1) & (y <= 9999), stamp.cast("date"))


def clock_minutes(hhmm_int) -> Column:
    """Minutes after midnight of an hhmm integer: (t div 100) * 60 + t mod 100, toward zero."""
    t = _col(hhmm_int)
    return ((t - t % 100) / 100 * 60).cast("int") + t % 100


def row_hash(columns, seed: int = 0) -> Column:
    """A 64-bit hash of all ``columns``, nulls and their places included."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns])
