"""Lenient text-to-number casts.

Raw fields arrive as text. Typing must never fail the job: unreadable text
becomes NULL. Whole-number fields accept a decimal fraction and truncate it
toward zero ('3.7' -> 3, '-3.7' -> -3, '.5' -> 0), the rule of Spark's
non-ANSI cast; ``try_cast`` alone would return NULL for them. Only ASCII
digits count. Surrounding white space is ignored: for whole numbers the
characters U+0000..U+0020 and U+007F (space, tab, line breaks and other
control characters, as Spark's own cast trims them); for decimals U+0000..U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits, optional fraction, white space around; \z is the
# very end of the text (Java's $ would also accept a trailing line terminator).
_WHOLE_TEXT = r"^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*\z"

# What a plain cast takes for a number although it is Java notation only.
_JAVA_NUMBER = r"0[xX]|[0-9.][dDfF][\x00-\x20]*\z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _lenient_whole(text: Column, type_name: str) -> Column:
    fast = text.try_cast(type_name)
    sign = F.regexp_extract(text, _WHOLE_TEXT, 1)
    digits = F.regexp_extract(text, _WHOLE_TEXT, 2)
    fraction = F.regexp_extract(text, _WHOLE_TEXT, 3)
    has_number = text.rlike(_WHOLE_TEXT) & ((F.length(digits) + F.length(fraction)) > 0)
    # The regex path runs only for text the plain cast rejects.
    truncated = F.when(has_number, F.concat(sign, F.lit("0"), digits).try_cast(type_name))
    return F.when(fast.isNotNull(), fast).otherwise(truncated)


def lenient_long(text: Column | str) -> Column:
    """Text -> BIGINT; fractions truncated, NULL when unreadable or beyond 64 bits."""
    return _lenient_whole(F.col(text) if isinstance(text, str) else text, "bigint")


def lenient_int(text: Column | str) -> Column:
    """Text -> INT; fractions truncated, NULL when unreadable or beyond 32 bits."""
    return _lenient_whole(F.col(text) if isinstance(text, str) else text, "int")


def lenient_double(text: Column | str) -> Column:
    """Text -> DOUBLE; decimal or scientific notation, NaN and Infinity kept, else NULL.

    Hexadecimal text and numbers with a type letter ('12d'), which the cast
    alone would read, are NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(~text.rlike(_JAVA_NUMBER), text.try_cast("double"))


def sentinel_double(text: Column | str, sentinel: str) -> Column:
    """Like :func:`lenient_double`, but the exact sentinel text is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c == F.lit(sentinel), F.lit(None).cast("double")).otherwise(lenient_double(c))


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds -> TIMESTAMP (an instant, so independent of the session time zone).

    NULL outside years 1..9999, which is where epoch milliseconds land.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))
