"""The three two-decimal rounding rules and percentages.

* ``round_scaled``: multiply by 100, round half to even, divide by 100.  Used
  for lengths of stay and grouped medians and means of the report tables.
* ``round_exact``: round the exact binary value of a double to two decimals,
  half to even.  Used for every percentage and the headline median.
* ``round_half_up``: decimal rounding half away from zero.  Used by the view
  forms on exact decimal day counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_scaled(c) -> Column:
    return F.rint(_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def round_exact(c) -> Column:
    # format_number formats the double's exact binary value with half-even
    # rounding, which is what correctly rounded two-decimal output needs.
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.00")).cast("double")


def round_half_up(c) -> Column:
    """Half-away-from-zero rounding of an exact decimal, returned as double."""
    return F.round(_col(c), 2).cast("double")


def percent(num, den) -> Column:
    """``num / den * 100`` rounded by ``round_exact``; 0.0 when ``den`` is 0."""
    num, den = _col(num), _col(den)
    ratio = F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)
    return F.when(den == 0, F.lit(0.0)).otherwise(round_exact(ratio))


def mean_of_hundredths(c) -> Column:
    """Mean of two-decimal values, rounded half to even to two decimals.

    Summing whole hundredths as integers keeps the result independent of
    the order in which partitions are combined.
    """
    hundredths = F.rint(_col(c) * F.lit(100.0)).cast("bigint")
    return F.rint(F.try_divide(F.sum(hundredths).cast("double"),
                               F.count(hundredths).cast("double"))) / F.lit(100.0)
