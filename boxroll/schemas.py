"""Declared schemas of the readings, summary and audit tables."""

from pyspark.sql import types as T

READING_SCHEMA = T.StructType(
    [
        T.StructField("reference", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

# Statistic columns of a summary row, in table order.
STAT_COLUMNS = [
    "average",
    "variance",
    "minimum",
    "first_quartile",
    "median",
    "third_quartile",
    "maximum",
]

# Summary rows as a pass produces them (no row key).
SUMMARY_COLUMNS = ["datetime", "id", *STAT_COLUMNS, "type"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("reference", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in STAT_COLUMNS],
        T.StructField("type", T.ByteType()),
    ]
)

SUMMARY_ROW_SCHEMA = T.StructType([f for f in SUMMARY_SCHEMA.fields if f.name != "reference"])

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.ByteType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_deleted", T.LongType()),
    ]
)

TIER_SCHEMA = T.StructType(
    [
        T.StructField("type", T.ByteType()),
        T.StructField("name", T.StringType()),
        T.StructField("width_seconds", T.IntegerType()),
        T.StructField("step_seconds", T.IntegerType()),
        T.StructField("min_count", T.IntegerType()),
        T.StructField("input_type", T.ByteType()),
    ]
)
