"""Parquet tables with declared schemas.

Readers check a file's own schema against the declared one before reading,
so a file with a different column set or type fails the job instead of
being silently cast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxroll.schemas import READING_SCHEMA, SUMMARY_SCHEMA, TIER_SCHEMA


class SchemaMismatch(ValueError):
    """A source does not have the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on any difference.

    Every file is checked, several at a time; only their footers are read.
    """
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(schema):
        raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
    table = spark.read.schema(schema).parquet(path)
    files = [unquote(f) for f in table.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            shapes = list(pool.map(lambda f: _shape(spark.read.parquet(f).schema), files))
        for file, shape in zip(files, shapes):
            if shape != [c for c in _shape(schema) if c in shape] or len(shape) != max(map(len, shapes)):
                raise SchemaMismatch(f"{file}: expected {_shape(schema)}, found {shape}")
    return table


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder.

    A table that exists but cannot be read still fails.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings: reference, id, datetime (zone-less), temperature."""
    return read_declared(spark, path, READING_SCHEMA)


def read_summary(spark: SparkSession, path: str, type_code: int | None = None) -> DataFrame:
    """A summary table: reference, datetime, id, statistics, type;
    optionally one tier, with the filter pushed to the scan."""
    df = read_declared(spark, path, SUMMARY_SCHEMA)
    return df if type_code is None else df.where(F.col("type") == F.lit(type_code))


def read_tiers(spark: SparkSession, path: str) -> DataFrame:
    """The tier configuration table."""
    return read_declared(spark, path, TIER_SCHEMA)
