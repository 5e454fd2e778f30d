"""Instants: parse landed ISO-8601 text, make UTC literals, take UTC dates.

All results are independent of the session time zone: parsing uses the
offset carried by the text, and dates are computed from epoch micros.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Accepted layout of a landed instant: date, 'T', time, an optional fraction
# of 1 to 6 digits, then 'Z' or a signed HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# The same date and time without any offset, in either landed layout.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
SLASHED_LOCAL = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"

_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_MICROS_PER_DAY = 86_400_000_000


def stamp_utc(text: Column) -> Column:
    """The UTC instant written in `text`, or null unless it is a real instant with an offset."""
    return F.when(
        text.rlike(ISO_INSTANT), F.try_to_timestamp(text, F.lit(_PATTERN))
    )


def local_form(text: Column) -> Column:
    """True when `text` is a real date and time written without any offset."""
    iso = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(_PATTERN)
    )
    slashed = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("yyyy/MM/dd HH:mm:ssXXX")
    )
    return (text.rlike(ISO_LOCAL) & iso.isNotNull()) | (
        text.rlike(SLASHED_LOCAL) & slashed.isNotNull()
    )


def instant(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant; naive datetimes are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column, data_type: DataType | None = None) -> Column:
    """The UTC calendar date of an instant (or the date of a zone-less timestamp)."""
    if isinstance(data_type, TimestampNTZType):
        return F.to_date(ts)
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_day_start(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(
        F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
    )


def hour_bucket(ts: Column, data_type: DataType | None = None) -> Column:
    """Index of the UTC hour holding an instant (hours since the epoch); never decreases with time.

    Zone-less timestamps use their own calendar hour.
    """
    if isinstance(data_type, TimestampNTZType):
        return F.unix_date(F.to_date(ts)).cast("long") * F.lit(24) + F.hour(ts)
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
