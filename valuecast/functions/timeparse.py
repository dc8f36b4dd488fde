"""Parse the mixed-format text times of the delivered tables into UTC.

Accepted text: ``YYYY-MM-DD``, then ``T`` or a space, then ``hh:mm:ss``, an
optional fraction of 1 to 6 digits, then nothing (UTC), ``Z``, `` UTC`` or an
offset ``+hh:mm`` / ``-hh:mm``.  Anything else, including empty text, ``N/A``
and impossible dates such as ``0000-00-00``, gives NULL.  Surrounding blanks
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, time, fraction digits, zone designator
_PATTERN = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?"
            r"(Z| UTC|[+-]\d{2}:\d{2})?$")


def parse_utc_timestamp(col: Column | str) -> Column:
    """Text to ``timestamp`` (UTC instant), NULL when the text is not valid."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(_PATTERN)
    date = F.regexp_extract(c, _PATTERN, 1)
    clock = F.regexp_extract(c, _PATTERN, 2)
    frac = F.rpad(F.regexp_extract(c, _PATTERN, 3), 6, "0")
    zone = F.regexp_extract(c, _PATTERN, 4)
    offset = (F.when((zone == "") | (zone == "Z") | (zone == " UTC"),
                     F.lit("+00:00")).otherwise(zone))
    canonical = F.concat_ws("", date, F.lit("T"), clock, F.lit("."), frac,
                            offset)
    parsed = F.try_to_timestamp(canonical,
                                F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed).cast("timestamp")
