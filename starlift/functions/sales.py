"""Derived columns for sales records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def model_category() -> Column:
    """Return the model id prefix before the first dash, or the whole id if it has no dash."""
    return F.substring_index("model_id", "-", 1)


def revenue_per_unit() -> Column:
    """Divide revenue by units sold, returning null instead of failing on zero units."""
    return F.try_divide("revenue", "units_sold")


def has_valid_date_id() -> Column:
    """Return whether the date id is 'DT' plus five digits, the only format that sorts by date."""
    return F.col("date_id").rlike(r"\ADT[0-9]{5}\z")


def calendar_date() -> Column:
    """Build the sale date from its parts, or null unless it is valid with a four-digit year."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        "sale_year", "sale_month", "sale_day", zero, zero, zero
    )
    return F.when(F.col("sale_year").between(1000, 9999), midnight.cast("date"))
