"""Column expressions for money: fixed-point rounding, conversion and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "PLN"

# Sums of double amounts are taken in this decimal type so that a total does not depend on the
# order in which partitions add up. Six places hold a two-place amount times a four-place rate.
EXACT_SUM_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Fixed-point cast; halves round away from zero, a double is read as its shortest form."""
    return _col(c).cast(f"decimal({precision},{scale})")


def convert_currency(
    amount: Column | str, currency: Column | str, rate: Column | str, base: str = BASE_CURRENCY
) -> Column:
    """Amount in the base currency: times 1 for the base currency, else times the rate."""
    factor = F.when(_col(currency) == F.lit(base), F.lit(1)).otherwise(_col(rate))
    return _col(amount) * factor


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, exact to six places, returned as decimal."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE))


def exact_total(c: Column | str) -> Column:
    """``exact_sum`` cast back to double for output."""
    return exact_sum(c).cast("double")


def growth_rate(last: Column | str, prev: Column | str) -> Column:
    """last / prev - 1; NULL when prev is 0 or NULL."""
    return F.try_divide(_col(last).cast("double"), _col(prev).cast("double")) - F.lit(1.0)


def share_of_total(part: Column | str, total: Column | str) -> Column:
    """part / total; NULL when total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
