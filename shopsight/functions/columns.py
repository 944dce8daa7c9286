"""Column expressions shared by the operators: flags, predicates, dates, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice: str | Column = "invoice") -> Column:
    """1 when the invoice number starts with ``C`` in either case, else 0 (null gives 0)."""
    inv = col(invoice)
    return F.when(F.substring(inv, 1, 1).isin("C", "c"), F.lit(1)).otherwise(F.lit(0))


def is_identified_priced() -> Column:
    """A fact line: the customer is known and the unit price is positive."""
    return F.col("customer_id").isNotNull() & (F.col("price") > 0)


def is_valid_sale() -> Column:
    """A sale that counts in every measure: identified, priced, not cancelled, positive quantity.

    Returns and cancellations are left out, never netted against the sale.
    """
    return is_identified_priced() & (is_cancelled() == 0) & (F.col("quantity") > 0)


def line_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Signed line amount ``quantity * price`` as an exact decimal."""
    return F.col(quantity).cast("decimal(20,0)") * F.col(price)


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "month")


def months_elapsed(later: str | Column, earlier: str | Column) -> Column:
    """12 x year difference + month difference of two month starts."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated (23 hours give 0)."""
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def money2(amount: str | Column) -> Column:
    """Round an exact amount half away from zero to 2 places, as a double."""
    return F.round(col(amount), 2).cast("double")


def midnight(day: str | Column) -> Column:
    """Zone-less timestamp at the start of a date."""
    return col(day).cast("timestamp_ntz")
