"""UTC timestamp and date helpers, using arithmetic that is independent of time zone settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS


def epoch_micros(seconds: Column) -> Column:
    """Convert fractional epoch seconds to the nearest whole microsecond."""
    return F.rint(seconds * SECOND_MICROS).try_cast("long")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, preserving fractional seconds."""
    return F.timestamp_micros(epoch_micros(seconds))


def stored_time_text(instant: Column) -> Column:
    """Format a timestamp as ``2024-03-09T16:00:00.500000`` in UTC, omitting a zero fraction.

    The resulting strings sort chronologically.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    micros = F.unix_micros(instant)
    utc_string = F.timestamp_add("microsecond", micros, epoch).cast("string")
    iso_string = F.replace(utc_string, F.lit(" "), F.lit("T"))
    return F.when(micros % SECOND_MICROS == 0, iso_string).otherwise(
        F.rpad(iso_string, 26, "0")
    )


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(F.floor(seconds) / DAY_SECONDS).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.pmod(F.floor(F.floor(seconds) / HOUR_SECONDS), F.lit(24)).cast("int")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def day_start_seconds(day: Column) -> Column:
    """Return the start of a date (midnight UTC) in epoch seconds."""
    return F.unix_date(day.cast("date")).cast("long") * DAY_SECONDS


def date_partitions(day: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date."""
    iso_date = day.cast("string")
    return {
        "year": iso_date.substr(1, 4),
        "month": iso_date.substr(6, 2),
        "day": iso_date.substr(9, 2),
    }


def partition_date() -> Column:
    """Build a date from the partition columns. Filtering on it enables partition pruning."""
    return F.concat_ws("-", "year", "month", "day").cast("date")


def day_folder(day: Column) -> Column:
    """Format a date as a partition path, such as ``year=2024/month=03/day=09``."""
    return F.format_string("year=%s/month=%s/day=%s", *date_partitions(day).values())
