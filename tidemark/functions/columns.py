"""Column helpers: normalised text, epoch conversions, parsing and rendering.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c) -> Column:
    """Text trimmed of blanks and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def upper_trim(c) -> Column:
    return F.upper(F.trim(col(c)))


def ms_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp (an instant; shown in the session zone)."""
    return F.timestamp_millis(col(c))


def ts_to_ms(c) -> Column:
    return F.unix_millis(col(c))


def utc_date(ms, offset_ms: int = 0) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Computed from the epoch value itself, so it does not depend on the session
    time zone.
    """
    return F.date_from_unix_date(F.floor((col(ms) + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int"))


def local_date(ms, zone: str) -> Column:
    """Calendar date that the clocks of a named time zone show at an epoch-millisecond instant.

    Computed without the session time zone.
    """
    seconds = (col(ms).cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date")


def processing_time() -> Column:
    """When a row is worked on: one instant for a whole query, or for each micro-batch of a stream."""
    return F.current_timestamp()


def floor_to(ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (in ms) of the epoch-aligned bucket of width ``size_ms`` holding ``ms``."""
    c = col(ms)
    return F.floor((c - F.lit(offset_ms)) / F.lit(size_ms)).cast("long") * F.lit(size_ms) + F.lit(offset_ms)


def _stripped(c) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def digits_to_long(c) -> Column:
    """Trimmed text of ASCII digits only, as a bigint; anything else is null."""
    t = _stripped(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def int_text(c) -> Column:
    """Trimmed text of an optional minus sign and ASCII digits within int range, else null."""
    t = _stripped(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("int"))


def long_to_ipv4(c) -> Column:
    """Low 32 bits of a bigint as a dotted IPv4 address, most significant byte first."""
    v = F.col(c) if isinstance(c, str) else c
    parts = [F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)


def csv_field(c) -> Column:
    """A value rendered as text for a comma-joined line: null becomes empty."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def null_lowest(c) -> Column:
    """Sort key placing nulls below every value (for max-style comparisons)."""
    return F.struct(col(c).isNotNull().alias("present"), col(c).alias("value"))
