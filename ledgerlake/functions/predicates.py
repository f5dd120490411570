"""Predicates and small derived values used by many reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import FLAG_AMOUNT, FRAUD_TYPES


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false(flag: Column | str) -> Column:
    """A false flag. NULL for a NULL flag, which ``where``, ``when`` and
    ``count_if`` treat as not qualifying; written as an equality so Spark can
    push it down to the Parquet scan."""
    return _c(flag) == F.lit(False)


def is_fraud(type_col: Column | str = "transaction_type") -> Column:
    """Typed exactly scam or phishing (case and spaces matter); false for NULL."""
    return F.coalesce(_c(type_col).isin(*FRAUD_TYPES), F.lit(False))


def finite_amount(amount: Column | str = "amount") -> Column:
    """A real number: not NULL, not NaN, not infinite."""
    a = _c(amount)
    return F.coalesce(a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf"))), F.lit(False))


def valid_amount(amount: Column | str = "amount", flag: Column | str = FLAG_AMOUNT) -> Column:
    """An amount that counts in totals: its flag is false and it is a finite number."""
    return is_false(flag) & finite_amount(amount)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (not banker's rounding)."""
    return F.round(_c(value), places)


def unix_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def unix_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))
