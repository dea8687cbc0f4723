"""Zone-less wall-clock times (timestamp_ntz) as text and epoch milliseconds.

Spark's ``date_format`` and timestamp differences pass a timestamp_ntz through
the session time zone, which moves readings that fall in a daylight-saving
gap. These helpers use the value's calendar fields only, so the result never
depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_text(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (zero-padded, 24-hour, fraction dropped); null stays null."""
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), F.second(col),
    )
    return F.when(col.isNotNull(), text)


def ntz_to_epoch_ms(col: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to the reading."""
    days = F.unix_date(F.to_date(col)).cast("long")
    seconds = F.hour(col).cast("long") * 3600 + F.minute(col).cast("long") * 60
    millis = (F.date_part(F.lit("SECOND"), col) * 1000).cast("long")
    return days * F.lit(86400000).cast("long") + seconds * 1000 + millis


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
