"""Rounding, finiteness checks and epoch arithmetic."""

import math
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, rint, unix_seconds

from tallyway.functions.columns import ColumnOrName, as_column


def all_finite(*values: ColumnOrName) -> Column:
    """Return true if every value is finite (neither NaN nor infinity), and null or false otherwise."""
    return reduce(and_, (F.abs(value) < math.inf for value in values))


def round_measures(
    value: ColumnOrName, mode: Literal["half_even", "half_up"], digits: int = 3
) -> Column:
    """Round for display. ``half_even`` matches NumPy and pandas, which ``bround`` does not always do."""
    if mode == "half_even":
        return rint(as_column(value) * 10.0**digits) / 10.0**digits
    if mode == "half_up":
        return F.round(value, digits)
    raise ValueError(f"Unknown rounding mode: {mode!r}")


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down. Independent of the session time zone."""
    return unix_seconds(timestamp)
