"""Reading date-times written as text into UTC instants.

Accepted layouts are ``yyyy-MM-dd HH:mm:ss`` (read as UTC) and ISO 8601 with ``T``, optional
fraction and optional offset (``Z`` or ``+hh:mm``; none means UTC).  Anything else - other
layouts, impossible dates such as 30 February, empty text - gives NULL.  The text is rewritten
to ISO 8601 with an explicit offset before the cast, so the session time zone never matters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_datetime_utc(c: Column, fmt: str | None = None) -> Column:
    """Text -> TIMESTAMP (an instant), NULL unless one of the accepted layouts.

    With ``fmt`` (a Spark datetime pattern such as ``MM/dd/yyyy HH:mm``) the text is read in
    that layout instead, as a UTC wall-clock time unless the layout itself has an offset or zone.
    """
    if fmt is not None:
        if re.search("[VzOXxZ]", re.sub("'[^']*'", "", fmt)):
            return F.try_to_timestamp(c, F.lit(fmt))
        return F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
    space = F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z"))
    iso = F.when(c.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    text = F.when(c.rlike(SPACE_LAYOUT), space).when(c.rlike(ISO_LAYOUT), iso)
    return text.try_cast("timestamp")


def utc_date(c: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
