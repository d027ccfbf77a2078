"""Column expressions for numeric validation and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive, using comparisons that push down to Parquet."""
    return (price > 0) & (price < float("inf"))


def floor_div(number: Column, divisor: int) -> Column:
    """Compute exact integer floor division; ``floor(a / b)`` would convert to double first."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))
