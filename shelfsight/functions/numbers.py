"""Exact arithmetic on prices and ratings. Uses decimals to round ties correctly and avoid overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_DISCOUNT_PERCENT = 20
# Upper bound on the decimal places needed to format any double.
MAX_DECIMALS = 339


def _to_wide_decimal(amount: Column) -> Column:
    return amount.cast("decimal(20,0)")


def is_deal(
    list_price: Column, sale_price: Column, min_percent: int = ALERT_DISCOUNT_PERCENT
) -> Column:
    """Check that both prices are known and the unrounded discount is at least ``min_percent``. Never returns null."""
    meets_threshold = _to_wide_decimal(sale_price) * 100 <= _to_wide_decimal(
        list_price
    ) * (100 - min_percent)
    return F.coalesce(
        (sale_price > 0) & (sale_price < list_price) & meets_threshold, F.lit(False)
    )


def discount_percentage(list_price: Column, sale_price: Column) -> Column:
    """Return the discount percentage, rounded half up to one decimal place."""
    savings = _to_wide_decimal(list_price) - _to_wide_decimal(sale_price)
    return (
        F.call_function(
            "div",
            savings * 2000 + _to_wide_decimal(list_price),
            F.nullifzero(_to_wide_decimal(list_price)) * 2,
        )
        / 10
    )


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def _to_shortest_decimal(number: Column) -> Column:
    """Cast a double to its shortest decimal form. Null for magnitudes >= 10^15, where doubles cannot hold tenths."""
    return number.try_cast("decimal(33,18)")


def rounded_mean(low: Column, high: Column) -> Column:
    """Return the mean of two ratings, rounded half up to one decimal place: 4.1 and 4.2 give 4.2."""
    exact_mean = F.round(
        (_to_shortest_decimal(low) + _to_shortest_decimal(high)) * F.expr("0.5BD"), 1
    )
    return F.coalesce(exact_mean.cast("double"), low / 2 + high / 2)


def normalize_rating(rating: Column) -> Column:
    """Normalize a rating to a five-point scale with one decimal place. Non-finite values become null.

    The input scale is inferred from the value: out of 100 if above 10, otherwise out of 10 if above 5.
    """
    scale_factor = (
        F.when(rating > 10, F.expr("0.05BD"))
        .when(rating > 5, F.expr("0.5BD"))
        .otherwise(F.expr("1BD"))
    )
    exact_rating = F.round(_to_shortest_decimal(rating) * scale_factor, 1).cast(
        "double"
    )
    overflow_fallback = F.when(rating > 10, F.round(rating / 20, 1)).otherwise(rating)
    return F.when(is_finite(rating), F.coalesce(exact_rating, overflow_fallback))


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form with at least one decimal place and no exponent, or as ``inf``/``nan``."""
    formatted = F.call_function(
        "format_number", number, F.lit("0.0" + "#" * MAX_DECIMALS)
    )
    return F.lower(F.replace(formatted, F.lit("∞"), F.lit("inf")))
