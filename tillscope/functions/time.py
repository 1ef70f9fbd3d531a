"""Purchase-time parsing and calendar labels.

All functions work on wall-clock values (``timestamp_ntz``): fields are read
as stored, with no time-zone shift, whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.text import as_column

# English three-letter month names, January first, as month labels print them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The one accepted layout of purchase-time text: yyyy-MM-dd HH:mm:ss, with a
# 'T' also accepted between date and time.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp_text(col: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp.

    Null, empty, other layouts ('31/12/2017 10:15', 'N/A') and impossible
    dates or times ('2017-02-30 12:00:00') give null; nothing raises. The
    layout check is a regular expression and the conversion a ``try_cast``,
    both evaluated in the JVM.
    """
    c = as_column(col)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def month_label(ts: Column | str) -> Column:
    """'Apr 2017': English month abbreviation and four-digit year."""
    t = as_column(ts)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(t)), F.lit(" "),
                    F.lpad(F.year(t).cast("string"), 4, "0"))


def minute_label(ts: Column | str) -> Column:
    """Minute of day as four digits HHmm, such as '0907'."""
    t = as_column(ts)
    return F.concat(F.lpad(F.hour(t).cast("string"), 2, "0"),
                    F.lpad(F.minute(t).cast("string"), 2, "0"))


def clock_hour_label(ts: Column | str) -> Column:
    """Clock hour as 'HH00', such as '0900' for 09:00:00 to 09:59:59."""
    t = as_column(ts)
    return F.concat(F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit("00"))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(as_column(ts).cast("date"), "month")
