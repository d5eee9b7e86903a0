"""Revenue, profit and ratios in exact decimal arithmetic.

Sums of doubles depend on the order in which partitions finish and can round incorrectly at half a
cent, so monetary values stay decimal until the final output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, signum, try_divide, try_mod
from pyspark.sql.types import DecimalType

from tillwise.functions.columns import ColumnOrName, as_column

# Holds any sum of line revenues exactly: two decimal places for cents plus four for the discount.
EXACT_DECIMAL_TYPE = "decimal(38,6)"


def line_revenue(line: Column | None = None) -> Column:
    """Return the unrounded revenue of an order line row or struct, or null if any input is null."""
    get_field = col if line is None else line.getField
    return get_field("quantity") * get_field("unit_price") * (1 - get_field("discount"))


def line_profit(*, discount_cost: bool = True) -> Column:
    """Return the unrounded profit of an order line. Requires the product's ``cost`` column.

    The shop's reports apply the discount to the whole margin, so the cost is discounted too.
    With ``discount_cost=False`` the full cost is charged.
    """
    if discount_cost:
        return (
            col("quantity") * (col("unit_price") - col("cost")) * (1 - col("discount"))
        )
    return line_revenue() - col("quantity") * col("cost")


def unit_margin() -> Column:
    """Return the catalogue price minus the cost."""
    return col("price") - col("cost")


def margin_pct() -> Column:
    """Return the unit margin as a percentage of the price, or null if the price is 0."""
    return percent(unit_margin(), "price")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 2,
    *,
    half_even: bool = False
) -> Column:
    """Divide and round once, to at most four decimal places. Return null if the denominator is 0.

    Spark's decimal division already rounds, so rounding its result would cause double rounding.
    Instead, the quotient is truncated to one extra decimal place, which keeps the rounding exact.
    """
    if not 0 <= places <= 4:
        raise ValueError("places must be from 0 to 4")
    scale_factor = 10 ** (places + 1)
    scaled_numerator = as_column(numerator).cast(EXACT_DECIMAL_TYPE) * scale_factor
    divisor = as_column(denominator).cast(EXACT_DECIMAL_TYPE)
    remainder = try_mod(scaled_numerator, divisor)
    quotient = try_divide(scaled_numerator - remainder, divisor)
    if not half_even:
        return F.round(quotient / scale_factor, places)
    # A non-zero remainder means an apparent tie is actually past the midpoint.
    tie_breaker = (signum(remainder) * signum(divisor)).cast("int") * Decimal("0.5")
    return bround((quotient + tie_breaker) / scale_factor, places)


def percent(
    part: ColumnOrName, total: ColumnOrName, places: int = 2, *, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, with the same rounding as ``ratio``."""
    return ratio(
        as_column(part).cast(EXACT_DECIMAL_TYPE) * 100,
        total,
        places,
        half_even=half_even,
    )


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is 0."""
    return percent(as_column(current) - as_column(previous), previous)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, for charts and notebooks."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
