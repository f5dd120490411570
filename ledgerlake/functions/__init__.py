"""Column expressions shared by the operators: lenient casts, epoch handling,
validity predicates and rounding. All are built-in Spark expressions, so they
run inside whole-stage codegen and never throw under ANSI mode."""

from ledgerlake.functions.casts import (
    epoch_seconds_to_timestamp,
    lenient_double,
    lenient_int,
    lenient_long,
    sentinel_double,
)
from ledgerlake.functions.predicates import (
    finite_amount,
    is_fraud,
    is_false,
    round_half_up,
    unix_day,
    unix_hour,
    valid_amount,
)

__all__ = [
    "epoch_seconds_to_timestamp",
    "finite_amount",
    "is_false",
    "is_fraud",
    "lenient_double",
    "lenient_int",
    "lenient_long",
    "round_half_up",
    "sentinel_double",
    "unix_day",
    "unix_hour",
    "valid_amount",
]
