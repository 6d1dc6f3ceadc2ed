"""Surrogate keys of the event history and the user daily totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(ts: Column | str) -> Column:
    """UTC timestamp as ``YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00``.

    The fraction has 6 digits, 3 when the microseconds are a whole number of
    milliseconds, and none when they are 0.  The text is built from the
    ``timestamp_ntz`` value itself, so the session time zone plays no part.
    """
    ts = _col(ts)
    base = F.substring(ts.cast("string"), 1, 19)
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(base, fraction, F.lit("+00"))


def event_key(account: Column | str, event_type: Column | str, ts: Column | str) -> Column:
    """``<account>-<event_type>-<timestamp text>``; NULL if any part is NULL."""
    return F.concat(_col(account), F.lit("-"), _col(event_type), F.lit("-"), timestamp_text(ts))


def user_day_key(user: Column | str, day: Column | str) -> Column:
    """``<user>-YYYY-MM-DD``; NULL if either part is NULL."""
    return F.concat(_col(user), F.lit("-"), _col(day).cast("string"))


def packed_id(value: Column | str) -> Column:
    """An id as bytes that :func:`unpacked_id` turns back: half as many for lower-case hexadecimal, as hashes are.

    Different ids give different bytes, so packed ids join and group as the ids do.  NULL stays NULL.
    """
    value = _col(value)
    digits = F.unhex(value)
    return F.when(F.lower(F.hex(digits)) == value, F.concat(F.lit(b"h"), digits)).otherwise(F.concat(F.lit(b"t"), value.cast("binary")))


def unpacked_id(packed: Column | str) -> Column:
    packed = _col(packed)
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"h"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
