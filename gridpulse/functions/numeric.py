"""Load aggregates that do not depend on the order of their rows.

Double sums depend on the order in which partitions are combined, so a
total that lands on a rounding tie can round either way from run to run.
Loads are therefore summed as whole numbers: micro-kilowatts, and what is
left of each load below that in units of 1e-15 kW, which is finer than a
double holds for loads of 1 kW or more.  Both sums are exact and associative.

A load that is not a finite number counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.text import as_col

LOAD_SCALE = 1_000_000
FINE_SCALE = 1e15


def finite(c: Column | str) -> Column:
    """The value, NULL for NaN and infinities."""
    return F.when(F.abs(as_col(c)) < F.lit(float("inf")), as_col(c))


def micro_units(c: Column | str) -> Column:
    """The nearest whole number of micro-kilowatts."""
    return F.round(finite(c) * F.lit(float(LOAD_SCALE))).cast("bigint")


def fine_units(c: Column | str) -> Column:
    """What :func:`micro_units` leaves, in units of 1e-15 kW."""
    return F.round((finite(c) - micro_units(c) / F.lit(float(LOAD_SCALE))) * F.lit(FINE_SCALE)).cast("bigint")


def from_units(micro: Column, fine: Column) -> Column:
    return micro / F.lit(float(LOAD_SCALE)) + fine / F.lit(FINE_SCALE)


def exact_sum(c: Column | str) -> Column:
    """Sum of the finite values, NULL when there is none."""
    return from_units(F.sum(micro_units(c)), F.sum(fine_units(c)))


def exact_avg(c: Column | str) -> Column:
    """Mean of the finite values from the exact sum."""
    return exact_sum(c) / F.nullif(F.count(finite(c)), F.lit(0))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the value's decimal form.

    The double is first taken to 9 decimal places, so a mean such as
    16.74 / 24, held as 0.69749999..., rounds as 0.6975 does.
    """
    return F.round(as_col(c).cast("decimal(38,9)"), digits).cast("double")
