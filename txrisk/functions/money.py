"""Order-independent summation of monetary amounts.

A rule compares the rounded spend with a limit, so batch and streaming jobs must agree to the cent regardless of how
rows are grouped. Each amount is therefore split into whole units and nano units (billionths). Both are integers,
which doubles add exactly up to 2^53. Beyond that, the sum loses precision instead of overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, when

from txrisk.functions.numeric import as_column

NANOS_PER_UNIT = 1e9
NANOS_PER_CENT = 1e7
LARGEST_SUM_IN_CENTS = 2.0**53 / 100


def whole_units(amount: Column | str) -> Column:
    """Round ``amount`` to the nearest whole number."""
    return rint(amount)


def nano_units(amount: Column | str) -> Column:
    """Return the signed remainder after subtracting :func:`whole_units`, in billionths."""
    return rint((as_column(amount) - whole_units(amount)) * NANOS_PER_UNIT)


def round_to_cents(units: Column, nanos: Column) -> Column:
    """Combine summed whole and nano units and round to the nearest cent."""
    cents = floor(nanos / NANOS_PER_CENT + 0.5)
    return when(
        F.abs(units) < LARGEST_SUM_IN_CENTS, (units * 100 + cents) / 100
    ).otherwise(units + cents / 100)
