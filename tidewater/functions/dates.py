"""Parsing of the article date strings into UTC instants.

Stored dates are ISO-8601 text with some variations: an offset such as
``+01:00``, a ``Z``, a space instead of ``T``, no seconds, a ``CET``/``CEST``
suffix, no offset at all (taken as UTC), the string ``NULL`` or NULL.  The
parse is a chain of native string rewrites into one canonical form, then one
lenient ``try_to_timestamp``; anything that does not fit becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named time-zone suffixes and the fixed offsets they stand for.
ZONE_SUFFIXES = {"CEST": "+02:00", "CET": "+01:00"}

CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_article_date(c: Column | str) -> Column:
    """The instant a stored date string denotes, or NULL when it cannot be read."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    # A space between date and time stands for 'T'.
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2})[ ]+(\d)", "$1T$2")
    for suffix, offset in ZONE_SUFFIXES.items():
        s = F.regexp_replace(s, rf"\s*{suffix}$", offset)
    s = F.regexp_replace(s, r"[zZ]$", "+00:00")
    # An offset written without a colon gets one.
    s = F.regexp_replace(s, r"(T[0-9:.]+[+-]\d{2})(\d{2})$", "$1:$2")
    # An offset of hours only gets minutes.
    s = F.regexp_replace(s, r"(T[0-9:.]+[+-]\d{2})$", "$1:00")
    # Minutes without seconds get ':00'.
    s = F.regexp_replace(s, r"(T\d{2}:\d{2})([+-]\d{2}:\d{2})?$", "$1:00$2")
    # No offset means UTC.
    s = F.when(s.rlike(r"[+-]\d{2}:\d{2}$"), s).otherwise(F.concat(s, F.lit("+00:00")))
    return F.try_to_timestamp(s, F.lit(CANONICAL_FORMAT))
