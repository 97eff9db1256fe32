"""Calendar attributes of dates and timestamps without a time zone.

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions use only the calendar fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.sql import literals

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(time: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return expr(f"year({time}) * 10000 + month({time}) * 100 + day({time})")


def month_label(time: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return expr(
        f"lpad(string(year({time})), 4, '0') || lpad(string(month({time})), 3, '-0')"
    )


def month_name(month_number: str) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return expr(f"elt({month_number}, {literals(MONTH_NAMES)})")


def day_name(time: str) -> Column:
    """Return the English name of the day of the week."""
    return expr(f"elt(weekday({time}) + 1, {literals(DAY_NAMES)})")


def whole_seconds_text(time: str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return expr(f"left(string({time}), 19)")


def hour_start(time: str) -> Column:
    """Truncate the timestamp to the hour."""
    return expr(
        f"make_timestamp_ntz(year({time}), month({time}), day({time}), hour({time}), 0, 0)"
    )
