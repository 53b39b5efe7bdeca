"""Numeric cleaning and the rounding rules of the price datasets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact averaging type: 18 decimals hold a float64 price's shortest text form.
EXACT_DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_volume(c) -> Column:
    """A double volume truncated toward zero (12.9 -> 12); NaN or out of range -> NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast("bigint"))


def round4(c) -> Column:
    """Round half away from zero to four places."""
    return F.round(_col(c), 4)


def exact_mean4(c) -> Column:
    """Mean of the non-NULL values, computed in decimal and rounded to four places.

    Averaging doubles directly gives results that differ in the last place
    with the order rows are added in, which flips some rounded means.
    """
    return F.round(F.avg(_col(c).cast(EXACT_DECIMAL)), 4).cast("double")
