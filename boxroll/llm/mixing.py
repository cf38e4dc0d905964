"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.llm.storage import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _lot() -> Column:
    """What a document's draws depend on: its id and text, so that documents without an id draw apart."""
    return F.xxhash64("doc_id", "text").alias("lot")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lot`` and ``size`` in words of each document; a null text has size 0."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", _lot(), size.alias("size"))


def _draw(seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("lot", seed), 11) * F.lit(2.0**-53)


def _copies(rate: Column, seed: Column) -> Column:
    return (F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seeds: int = 32
) -> DataFrame:
    """Per source: its ``source_size``, ``target`` in words, repetition ``rate`` and ``seed``.

    Sources in code-point order, null last, take ``weights`` in turn. Together they
    are to give ``share`` of all words. A target stops at ``most`` times the source's
    size; the excess goes to the others by weight until none is above. An empty
    source has target and rate 0.

    Each document gets one copy by chance for the rate's fraction. Of ``seeds`` seeds
    for those draws, each source uses the one whose total comes nearest its target,
    which matters where few documents hold most of a source's words.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = per_source.select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * most).alias("cap"),
    )
    # Sources reach their caps in order of cap by weight. The level of those still
    # below theirs is what earlier caps leave, spread over the remaining weight.
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level).withColumn("open", F.col("level") <= F.col("cap") / F.col("weight"))
    # Every source that reaches its cap lowers the level, so the first open one has the greatest.
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everywhere)
    target = F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))
    rates = stored(
        levels.select("source", "source_size", target.alias("target")).withColumn(
            "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
        ),
        "source-rates",
    )
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k))).alias(f"taken_{k}") for k in range(seeds)]
    totals = _with_source(sizes, rates).groupBy("source", "source_size", "target", "rate").agg(*taken)
    tries = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)])
    return stored(totals.select("source", "source_size", "target", "rate", F.array_min(tries)["seed"].alias("seed")), "source-seeds")


def _with_source(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with their source's columns. The stored table's size decides between broadcast and shuffle."""
    named = rates.withColumnRenamed("source", "_rated_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_rated_source")), "left").drop("_rated_source")


def with_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """``sizes`` with the source's figures and ``copies``, how often the mix takes the document."""
    return _with_source(sizes, rates).withColumn("copies", _copies(F.col("rate"), F.col("seed")))


def mix(docs: DataFrame, **options: float | Sequence[float]) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    All columns are kept, whatever their names. A repeated row counts each time and is taken
    as often as its twin. ``options`` are those of :func:`source_rates`.
    """
    rates = source_rates(stored(document_sizes(docs), "document-sizes"), **options)
    rows = docs.select("source", _lot(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"))
    repeated = with_copies(rows, rates).where("copies > 0").select("_document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_document.*")
