"""Rounding of summary statistics to one decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude nine decimals no longer fit DECIMAL(38, 9); such values
# are rounded as doubles instead of failing the job.
_DECIMAL_SAFE = 1e18


def round1(col: Column) -> Column:
    """Round to one decimal, halves away from zero, stable at ties.

    Means of one-decimal values often land on an exact tie, where the last
    binary digit of a double decides the result. Rounding first to nine
    decimals as a DECIMAL removes that noise, so 20.55 always becomes 20.6
    whatever the summation order. NULL stays NULL.
    """
    exact = F.round(col.cast("decimal(38,9)"), 1).cast("double")
    return F.when(F.abs(col) < F.lit(_DECIMAL_SAFE), exact).otherwise(F.round(col, 1))
