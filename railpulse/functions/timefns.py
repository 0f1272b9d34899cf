"""Time expressions that stay in zone-free timestamps, whatever the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.config import BOARD_REQUEST_DATE_FORMAT


def hour_floor(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its clock hour, keeping the zone-free type.

    ``date_trunc`` would return a zoned timestamp and can move hours across a
    daylight-saving change in the session zone, so the hour is rebuilt from parts.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def shift_hours(ts: Column, hours: int) -> Column:
    """Move a timestamp by a fixed number of hours, with no daylight-saving logic."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


def utc_instant(ts: Column) -> Column:
    """A zone-free timestamp read as UTC, for event times, which need a zoned type."""
    return F.to_timestamp(F.concat(ts.cast("string"), F.lit("+00:00")))


# Shape of a post time such as "Mon Jan 08 09:05:00 +0000 2024" (fixed width).
_POST_TIME = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"

# English month abbreviations in calendar order, three letters each.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def parse_post_time(text: Column) -> Column:
    """Parse a post time like ``Mon Jan 08 09:05:00 +0000 2024`` to its UTC clock time.

    The text has fixed width, so its parts are cut by position and rebuilt as
    ISO text; ``try_cast`` then rejects impossible dates without raising. The
    weekday is not needed; the offset is applied explicitly, so the result is
    the UTC wall-clock time as TIMESTAMP_NTZ. Text of another shape gives null.
    """
    month = ((F.instr(F.lit(_MONTHS), F.substring(text, 5, 3)) + 2) / 3).try_cast("int")
    iso = F.concat(
        F.substring(text, 27, 4),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lit("-"),
        F.substring(text, 9, 2),
        F.lit(" "),
        F.substring(text, 12, 8),
    )
    local = iso.try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, 21, 1) == "-", -1).otherwise(1)
    offset_min = (F.substring(text, 22, 2).try_cast("int") * 60 + F.substring(text, 24, 2).try_cast("int")) * sign
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0))
    return F.when(text.rlike(_POST_TIME) & (month > 0), utc)


# Shape of the export's time text: day/month/year hour:minute:second AM|PM.
_EXPORT_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)\z"


def _export_time_value(text: Column) -> Column:
    """The export's time text as TIMESTAMP_NTZ, or null when it is not a real date-time.

    The parts are rebuilt as ISO text on a 24-hour clock and cast with
    ``try_cast``, so no time zone is involved (a clock time inside a
    daylight-saving gap of the session zone stays valid) and impossible dates
    such as 31/02 give null instead of raising.
    """
    day, month, year, hour, minute, second, half = [F.regexp_extract(text, _EXPORT_TIME, i) for i in range(1, 8)]
    h12 = hour.try_cast("int")
    h24 = (h12 % 12) + F.when(F.upper(half) == "PM", 12).otherwise(0)
    iso = F.concat(
        year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "),
        F.lpad(h24.cast("string"), 2, "0"), F.lit(":"), minute, F.lit(":"), second,
    )
    return F.when(text.rlike(_EXPORT_TIME) & (h12 >= 1) & (h12 <= 12), iso.try_cast("timestamp_ntz"))


def export_time_is_valid(text: Column) -> Column:
    """True when the export's time text is a real date-time in its 12-hour format."""
    return F.coalesce(_export_time_value(text).isNotNull(), F.lit(False))


def parse_export_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy hh:mm:ss AM`` export text to TIMESTAMP_NTZ; invalid text gives null."""
    return _export_time_value(text)


def board_request_time(ts: Column) -> Column:
    """Write a poll time as the board service expects it, e.g. ``Mon Jan 8 2024 08:05``.

    Seconds and fractions are cut off, never rounded.
    """
    # Only the date is formatted: a time would pass through the session's zone, which can skip an hour.
    clock = F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))
    return F.concat_ws(" ", F.date_format(F.to_date(ts), BOARD_REQUEST_DATE_FORMAT), clock)
