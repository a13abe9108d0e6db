"""Parsing of the export's date text ``M/d/yyyy H:mm`` into zone-less timestamps.

The text is matched against a strict pattern and the parts are assembled with
``try_make_timestamp_ntz``, so an impossible date such as ``2/30/2023 10:00`` or free text
such as ``TBD`` yields null instead of failing the job, and no session time zone can shift
the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month 1-12 and day 1-31 with one or two digits, four-digit year, hour 0-23, two-digit minute.
EXPORT_DATE_PATTERN = (
    r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4}) ([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
)


def parse_export_timestamp(c: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` text to ``timestamp_ntz``; anything else gives null."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, EXPORT_DATE_PATTERN, i).cast("int")

    return F.when(
        c.rlike(EXPORT_DATE_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )
