"""Repairs of sales measures.

Both repairs read the *raw* columns, so they must be built from the same inputs and placed in
one ``select``: chaining them changes the answer (amount -60, quantity 3, price NULL gives amount
NULL and price 20 only when both read the raw row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnLike, col


def reconcile_amount(amount: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Replace an amount that is NULL, negative or unequal to ``|price| * quantity`` with that
    product. A comparison with a NULL product keeps the raw amount."""
    a, q, p = col(amount), col(quantity), col(price)
    expected = F.abs(p) * q
    return (F.when(a.isNull(), expected)
            .when(a < 0, expected)
            .when(a != expected, expected)
            .otherwise(a))


def derive_price(price: ColumnLike, amount: ColumnLike, quantity: ColumnLike) -> Column:
    """A NULL price becomes ``|amount|`` divided by quantity, truncated toward zero; NULL when the
    quantity is 0 or NULL. A present price is kept, even when negative or zero."""
    p, a, q = col(price), col(amount), col(quantity)
    truncated = F.call_function("div", F.abs(a), F.nullif(q, F.lit(0)))
    return F.when(p.isNull(), truncated.cast("int")).otherwise(p)


def fill_default(c: ColumnLike, value) -> Column:
    return F.coalesce(col(c), F.lit(value))
