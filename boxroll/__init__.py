"""boxroll: downsampling and retention of sensor time series on Spark.

Raw readings are summarised into five-minute box-plot rows (mean, variance,
minimum, quartiles, maximum), those into hourly rows and those into daily
rows. A window is summarised only once its own series has moved past it and
only when enough inputs are present; its inputs are purged either way. Every
operator is a function from DataFrames to DataFrames, so the same code runs
on a batch table, inside a streaming micro-batch, or over a JDBC source.
"""

from boxroll.tiers import DEFAULT_TIERS, Tier, tiers_from_table

__all__ = ["DEFAULT_TIERS", "Tier", "tiers_from_table"]
