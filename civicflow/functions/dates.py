"""Date parsing and UTC calendar helpers.

Every parser returns null instead of failing, so dirty values fall through to
the next candidate whatever the ANSI setting. The jobs run with a UTC session
time zone (see ``civicflow.session.use_utc``), so calendar fields are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes that a pattern must match before it is parsed.
_PATTERN_SHAPES = {
    "dd/MM/yyyy": "^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyy-MM-dd": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy/MM/dd": "^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
    "yyyy-MM-dd HH:mm:ss": "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}

# timestamp_seconds overflows beyond about 9.2e12 seconds; keep well inside.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

# A cast alone would also take Java's type suffixes, as in "17d".
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_pattern(text: Column, pattern: str) -> Column:
    """Timestamp of ``text`` under ``pattern``; the whole text must match, with
    two-digit day and month, a four-digit year and a real calendar date."""
    shape = _PATTERN_SHAPES[pattern]
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_epoch_seconds(text: Column) -> Column:
    """Timestamp of epoch seconds given as a number or numeric text. The fraction
    is dropped (towards zero) and the value is never rescaled."""
    d = text.try_cast("double")
    ok = text.rlike(_NUMBER) & d.isNotNull() & (F.abs(d) < _MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(d.cast("long")))


def parse_candidate(text: Column, fmt: str) -> Column:
    """Parse one date alias value by its format ('epoch' or a pattern)."""
    if fmt == "epoch":
        return parse_epoch_seconds(text)
    return parse_pattern(text, fmt)


def parse_raw_date(text: Column) -> Column:
    """RAW ``date`` text to a timestamp: exactly ``yyyy-MM-dd HH:mm:ss`` with a
    four-digit year, a real date and a valid time; anything else is null."""
    return parse_pattern(text, "yyyy-MM-dd HH:mm:ss")


def weekday_name(ts: Column) -> Column:
    """Full English day name, such as Sunday."""
    return F.date_format(ts, "EEEE")
