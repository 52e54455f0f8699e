"""Units of measure and conversion from pounds to metric tons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published figures depend on this rounded factor, these labels and these weight unit keywords.
METRIC_TONS_PER_POUND = 0.0004535924
METRIC_TONS = "metric tons"
METRIC_TONS_WEEKLY = "Metric Tons"
WEIGHT_UNIT_KEYWORDS = ("pound", "ton")


def is_pound_unit(unit_name: Column) -> Column:
    """Check whether the unit name contains 'pound' (case-insensitive); false for null."""
    return F.coalesce(F.lower(unit_name).contains("pound"), F.lit(False))


def is_weight_unit(
    unit_name: Column, keywords: Sequence[str] = WEIGHT_UNIT_KEYWORDS
) -> Column:
    """Check whether an already lowercased unit name contains any of ``keywords``.

    This is a substring match, so the default keywords also match 'cartons'.
    """
    return reduce(or_, (unit_name.contains(keyword) for keyword in keywords))


def convert_pounds(
    quantity: Column, unit_name: Column, pound_factor: float = METRIC_TONS_PER_POUND
) -> Column:
    """Cast the quantity to double and convert pounds to metric tons; other units are unchanged."""
    amount = quantity.cast("double")
    return F.when(is_pound_unit(unit_name), amount * pound_factor).otherwise(amount)
