"""Scalar ``Column`` helpers.

Every helper returns a native expression, so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the statement vendor uses for "no value".
MISSING_MARKERS = ["-", "N/A", "No Debt"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """Double NaN becomes SQL NULL (Spark orders NaN above every number)."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def clean_numeric(col) -> Column:
    """Trimmed text to double; vendor markers, ``None`` and unreadable text
    give null."""
    text = F.trim(_c(col).cast("string"))
    return F.when(text.isin(*MISSING_MARKERS), F.lit(None).cast("double")) \
        .otherwise(nan_to_null(text.try_cast("double")))


def parse_date(col) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; bad text gives null."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def quarter_end(fiscal_period) -> Column:
    """``YYYY-MM`` to the last day of its calendar quarter; an invalid month
    (such as 13) or malformed text gives null."""
    text = F.trim(_c(fiscal_period))
    pattern = r"^(\d{4})-(\d{1,2})$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2).try_cast("int")
    valid = (year != "") & month.between(1, 12)
    start = F.make_date(year.try_cast("int"), F.when(valid, month), F.lit(1))
    return F.when(valid, F.last_day(F.add_months(F.trunc(start, "quarter"), 2)))


def period_tag(col) -> Column:
    """Report period as ``MMdd`` text, e.g. ``1231``."""
    return F.date_format(_c(col), "MMdd")


def exchange_symbol(code) -> Column:
    """``600519.SH`` -> ``SHSE:600519``; anything not ``dddddd.XX`` gives null."""
    c = _c(code)
    return F.when(c.rlike(r"^[0-9]{6}\.[A-Za-z]{2}$"),
                  F.concat(F.substring(c, 8, 2), F.lit("SE:"), F.substring(c, 1, 6)))


def split_group_sender(sender, content) -> tuple[Column, Column]:
    """Split a group message ``<member>:\\n<body>``.

    Returns ``(member, body)``.  For a sender ending in ``@chatroom`` the
    content is split at its first colon-newline; without a separator both
    parts are the whole content.  Other senders give member ``''`` and the
    content as body.  Null content gives null body (and null member in a
    group).
    """
    s, c = _c(sender), _c(content)
    is_group = F.coalesce(s.endswith("@chatroom"), F.lit(False))
    pos = F.instr(c, ":\n")
    member = F.when(is_group, F.when(pos > 0, F.substring_index(c, ":\n", 1)).otherwise(c)) \
        .otherwise(F.lit(""))
    body = F.when(is_group & (pos > 0), c.substr(pos + 2, F.length(c))).otherwise(c)
    return member, body


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone
    (computed from epoch microseconds)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))
