"""Money arithmetic kept in decimals so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions._col import ColumnOrName, as_col

PRICE_TYPE = "decimal(10,2)"


def to_price(c: ColumnOrName) -> Column:
    """Unit price as decimal(10,2), rounded half away from zero at the cent.

    Spark converts a double through its shortest decimal text, so 3.505 becomes
    3.51 and 3.4949999 becomes 3.49. Values that do not fit become NULL.
    """
    return as_col(c).try_cast(PRICE_TYPE)


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Exact quantity x price (bigint x decimal(10,2) is decimal(31,2))."""
    return as_col(quantity) * as_col(price)


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(as_col(c), scale)


def mean_half_up(total: ColumnOrName, count: ColumnOrName, scale: int = 1) -> Column:
    """``total / count`` of two integers, rounded half away from zero.

    Computed in integer arithmetic so a mean lying exactly on a rounding
    boundary is never pushed across it by floating-point error. Returns a
    double; NULL when the count is 0 or either input is NULL.
    """
    t = as_col(total).cast("bigint")
    n = as_col(count).cast("bigint")
    factor = 10**scale
    numerator = F.abs(t) * (2 * factor) + n
    denominator = n * 2
    # Exact integer floor division: subtract the remainder first.
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    scaled = F.when(n > 0, F.signum(t).cast("bigint") * whole)
    return (scaled / F.lit(factor)).cast("double")
