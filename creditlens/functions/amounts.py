"""Money expressions.

The net amount of an order line is ``price * qty - discount``; discount is an
amount off the line, not a rate, so the result can be negative.  A missing
price has two meanings in the workload: SQL reports skip the whole line, while
the itemized segment and the JSON feeds count the price as 0 and still
subtract the discount.

Amounts are DOUBLE in the tables.  Where a rule compares sums exactly (segment
thresholds, reconciliation to the cent), the sums are taken in DECIMAL so that
they do not depend on summation order, and therefore not on partitioning.  An amount
too large for that is added as a DOUBLE, so such a sum has two parts: ``exact`` and ``large``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact money: 18 integer digits and 8 decimals per value, which leaves room for a product with an
# integer quantity in 38 digits.
MONEY = T.DecimalType(26, 8)
#: Amounts below this are exact.
EXACT_BELOW = 1e18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(price: str | Column = "price", qty: str | Column = "qty",
               discount: str | Column = "discount", missing_price: str = "skip") -> Column:
    """``price * qty - discount``.

    ``missing_price='skip'`` leaves the amount NULL when any input is NULL;
    ``'zero'`` treats a NULL price as 0 (qty or discount NULL still give NULL).
    """
    p = _col(price)
    if missing_price == "zero":
        p = F.coalesce(p, F.lit(0.0))
    elif missing_price != "skip":
        raise ValueError(f"missing_price must be 'skip' or 'zero', not {missing_price!r}")
    return p * _col(qty) - _col(discount)


def _money(fits: Column, exact: Column, amount: Column) -> Column:
    return F.struct(F.when(fits, exact).alias("exact"), F.when(~fits, amount).alias("large"))


def money(c: str | Column) -> Column:
    """A DOUBLE amount as (exact, large).  The DECIMAL takes the shortest text of the double."""
    fits = F.abs(_col(c)) < EXACT_BELOW
    return _money(fits, F.when(fits, _col(c)).cast(MONEY), _col(c))


def net_money(price: str | Column = "price", qty: str | Column = "qty",
              discount: str | Column = "discount", missing_price: str = "skip") -> Column:
    """:func:`net_amount` as (exact, large)."""
    amount = net_amount(price, qty, discount, missing_price)
    p = F.coalesce(_col(price), F.lit(0.0)) if missing_price == "zero" else _col(price)
    fits = F.greatest(F.abs(p), F.abs(p * _col(qty)), F.abs(_col(discount))) < EXACT_BELOW
    decimal = lambda c: F.when(fits, c).cast(MONEY)
    return _money(fits & amount.isNotNull(), decimal(p) * _col(qty) - decimal(_col(discount)), amount)


def total(c: str | Column) -> Column:
    """The sum of (exact, large) amounts, part by part."""
    return F.struct(F.sum(_col(c)["exact"]).alias("exact"), F.sum(_col(c)["large"]).alias("large"))


def as_double(c: str | Column) -> Column:
    exact, large = _col(c)["exact"].cast("double"), _col(c)["large"]
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def exceeds(a: str | Column, b: str | Column) -> Column:
    """Whether one (exact, large) amount is more than another, exactly if neither has a large part."""
    a, b = _col(a), _col(b)
    return F.when(a["large"].isNull() & b["large"].isNull(), a["exact"] > b["exact"]).otherwise(as_double(a) > as_double(b))


def zero_if_null(c: str | Column, zero: object = 0) -> Column:
    """The JDBC-getter rule: a NULL number reads as 0."""
    return F.coalesce(_col(c), F.lit(zero))


def round_cents(c: str | Column) -> Column:
    """Round to cents, half away from zero (exact on DECIMAL input)."""
    return F.round(_col(c), 2)
