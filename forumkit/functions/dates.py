"""Dump dates: text ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of 1 to 3 digits, no zone."""

from pyspark.sql import Column, functions as F

from forumkit.functions._col import as_col

# The only accepted shape of a dump date; the cast below then rejects impossible calendar
# values such as month 13, hour 24 or February 30.
DUMP_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"

# Date rendering of the activity report, e.g. "Thu Jan 01 09:00:00 UTC 2015".
REPORT_DAY_FORMAT = "EEE MMM dd"


def dump_instant(c) -> Column:
    """The instant a dump date names, as TIMESTAMP_NTZ, or null when the text is not valid."""
    c = as_col(c)
    return F.when(c.rlike(DUMP_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def render_report_date(c) -> Column:
    """Render an instant as the activity report prints it, milliseconds dropped.

    The time is taken from the instant's text, because a date format would read it in the session's
    time zone, where an hour may be missing."""
    text = as_col(c).cast("string")
    return F.concat(F.date_format(F.substring(text, 1, 10).cast("date"), REPORT_DAY_FORMAT), F.lit(" "),
                    F.substring(text, 12, 8), F.lit(" UTC "), F.substring(text, 1, 4))
