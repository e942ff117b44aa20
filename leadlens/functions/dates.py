"""Date parsing for export lines.

Accepted forms, tried in order, after stripping outer whitespace:
``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped) and ``M/d/yyyy``.
Anything else, and impossible days such as 2024-02-30, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip_ws

# Accepted shapes; the strict parser then rejects impossible days and times.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# What most lines hold; a plain cast reads it, and rejects impossible days as well.
PLAIN_DATE_RE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YEAR_ZERO_RE = r"^0000-|/0000$"
# (shape, Spark datetime pattern), tried in order.
DATE_FORMS = (
    (ISO_DATE_RE, "yyyy-MM-dd"),
    (ISO_TIME_RE, "yyyy-MM-dd HH:mm:ss"),
    (US_RE, "M/d/yyyy"),
)


def parse_campaign_date(raw: Column | str) -> Column:
    """Text -> DateType, null when the text is not one of the accepted forms or not a real day.

    One regex test per form guards a strict pattern parse (Spark resolves
    datetime patterns strictly, so 2024-02-30, hour 24 and year 0 fail).
    The expression stays small because the optimizer copies it into the
    not-null filter that drops unreadable lines.
    """
    text = F.col(raw) if isinstance(raw, str) else raw
    s = strip_ws(text)
    out = None
    for shape, pattern in DATE_FORMS:
        parsed = F.try_to_date(s, pattern)
        out = F.when(s.rlike(shape), parsed) if out is None else out.when(s.rlike(shape), parsed)
    # The pattern parser accepts year 0, which is no calendar year.
    return F.when(text.rlike(PLAIN_DATE_RE), text.try_cast("date")).when(~s.rlike(YEAR_ZERO_RE), out)
