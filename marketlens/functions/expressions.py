"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

#: Status values named by the analyses; they are compared byte for byte.
DELIVERED_STATUS = "delivered"
CANCELED_STATUS = "canceled"
UNAVAILABLE_STATUS = "unavailable"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_timeline(purchase: str | Column = PURCHASED,
                   delivered: str | Column = DELIVERED) -> Column:
    """True when the order's timeline is possible.

    An order is valid when it was purchased strictly before it reached the
    customer, or has not reached the customer yet.  Delivery at the instant of
    purchase is invalid, and so is a missing purchase time with a delivery.
    The result is never NULL.
    """
    p, d = _col(purchase), _col(delivered)
    return F.coalesce(p < d, F.lit(False)) | d.isNull()


def is_delivered(status: str | Column = "order_status") -> Column:
    """Exact status 'delivered'; 'DELIVERED' and padded values do not count."""
    return F.coalesce(_col(status) == F.lit(DELIVERED_STATUS), F.lit(False))


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' label of a timestamp (NULL stays NULL)."""
    return F.date_format(_col(ts), "yyyy-MM")


def sunday_week_label(ts: str | Column) -> Column:
    """Calendar year, '-', and a two-digit week number 00-53.

    Weeks start on Sunday and the days before the year's first Sunday form
    week 00, so 2017-01-01 (a Sunday) is '2017-01' and 2018-01-01 (a Monday)
    is '2018-00'.  With day-of-year d (1-based) and day-of-week w (1 = Sunday)
    the week is (d + 7 - w) div 7.
    """
    t = _col(ts)
    week = F.floor((F.dayofyear(t) + F.lit(7) - F.dayofweek(t)) / F.lit(7))
    return F.concat(F.date_format(t, "yyyy"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL for an empty group.

    ``total`` is an exact sum (integer or decimal).  Converting the exact sum
    once and dividing once keeps the result independent of how the rows were
    partitioned, unlike averaging doubles.
    """
    return F.try_divide(total.cast("double"), count.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: Column, count: Column, places: int, scale: int = 0) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``places``, as a double.

    ``total`` is an exact sum whose values have ``scale`` decimal places
    (0 for integers, 2 for money).  The rounding is done on integers, so a
    mean that lies exactly half-way rounds away from zero and no intermediate
    decimal rounding can move it across a boundary.  NULL when ``count`` is 0.
    """
    big = "decimal(38,0)"
    unscaled = (total * F.lit(10 ** scale)).cast(big) * F.lit(10 ** places).cast(big)
    den = count.cast(big) * F.lit(10 ** scale).cast(big)
    num2 = F.abs(unscaled) * F.lit(2).cast(big) + den
    den2 = den * F.lit(2).cast(big)
    quotient = ((num2 - F.pmod(num2, den2)) / den2).cast(big)
    signed = F.when(unscaled < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10 ** places)))
