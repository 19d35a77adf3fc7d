"""Exact monetary arithmetic. Prices are serialized in topics as 32-bit floats, but stored and summed as decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, when

from furrow.functions.columns import ColumnOrName, as_column

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"

_PRICE_LIMIT = 1e8


def exact_price(price: ColumnOrName) -> Column:
    """Round a float's exact value to cents, half away from zero. Return null if it is non-finite or too large.

    A plain cast rounds the float's shortest decimal representation, so the float 1.005 (actually
    1.00499999...) would become 1.01. Multiplying a float by 100 is exact in double precision.
    """
    value = as_column(price).cast("double")
    cents = floor(F.abs(value) * 100 + 0.5) * signum(value).cast("long")
    return when(
        F.abs(value) < _PRICE_LIMIT,
        (cents.cast("decimal(12,0)") * Decimal("0.01")).cast(PRICE_TYPE),
    )


def revenue(
    price: ColumnOrName = "price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity as a decimal wide enough to sum without overflow."""
    return (as_column(price) * as_column(quantity)).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum `amount`, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
