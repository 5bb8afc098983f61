"""Parsing and formatting of instants and local times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time that carries a zone: Z or a numeric offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
# ISO-8601 date-time without any zone designator.
ISO_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"
# A calendar date alone.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Strict UTC form accepted by the sensor API validator.
ISO_UTC_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def _cast_ts(text: Column) -> Column:
    return F.try_to_timestamp(text)


def parse_zoned_instant(text: Column) -> Column:
    """Instant from ISO text with Z or an offset; anything else is null."""
    return F.when(text.rlike(ISO_WITH_ZONE), _cast_ts(text))


def parse_instant_lenient(text: Column) -> Column:
    """Instant from ISO text with a zone, a zone-less date-time read as UTC,
    or a date alone at midnight UTC. Anything else is null.

    Zone-less text is read in the session time zone, which jobs pin to UTC.
    """
    return (F.when(text.rlike(ISO_WITH_ZONE), _cast_ts(text))
            .when(text.rlike(ISO_NO_ZONE), _cast_ts(text))
            .when(text.rlike(ISO_DATE), _cast_ts(text)))


def parse_utc_z(text: Column) -> Column:
    """Instant from the strict ``...Z`` form only."""
    return F.when(text.rlike(ISO_UTC_Z), _cast_ts(text))


def iso_z(ts: Column, exact: bool = False) -> Column:
    """Instant as ``YYYY-MM-DDTHH:MM:SSZ`` (session time zone must be UTC),
    with microseconds after the seconds if ``exact``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss" + (".SSSSSS" if exact else "") + "'Z'")


def local_datetime(text: Column) -> Column:
    """Local date-time text without zone as TIMESTAMP_NTZ, never shifted."""
    return text.try_cast("timestamp_ntz")


def monday_of(d: Column) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(F.next_day(d, "Mon"), 7)
