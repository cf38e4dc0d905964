"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept: a Spark session, the documents and the
data folder. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxroll.llm import mixing, packing, queries, repeats, simhash, toxicity
from boxroll.llm.storage import stored


def _in_small_batches(spark: SparkSession) -> None:
    """Texts go to Python a few megabytes at a time, so that a stage's memory doesn't depend on their lengths."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic."""
    _in_small_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _in_small_batches(spark)
    return simhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages they share or repeat."""
    _in_small_batches(spark)
    return repeats.strip_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, with their ids, and their places in training sequences."""
    _in_small_batches(spark)
    return packing.pack(stored(queries.token_pieces(docs, spell_markers=True), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
