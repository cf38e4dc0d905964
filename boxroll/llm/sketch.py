"""Document fingerprints that keep every shingle hash below a fixed fraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.llm.storage import stored

#: Documents that one task puts in order at a time, about.
_ROWS_TOGETHER = 2000


def with_sketch(df: DataFrame, text: str, name: str, words: int = 5, one_in: int = 2) -> DataFrame:
    """``df`` with the array ``name``: the shingle hashes of column ``text`` that lie in the lowest ``one_in``-th.

    Shingles are runs of ``words`` words between ASCII white space; a shorter text is
    one shingle, an empty or null text has none. The bound is the same for all texts,
    so a sketch grows with its text, and the sketch of a union is the union of sketches.
    Where no hash is below the bound the smallest one stands for the text.
    """
    h, all_, low = f"{name}_words", f"{name}_all", f"{name}_low"
    parts = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn(h, F.transform(parts, lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)]),
    )
    df = df.withColumn(all_, F.when(F.size(h) >= words, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
    bound = -(1 << 63) + (1 << 64) // one_in
    df = df.withColumn(low, F.array_distinct(F.filter(all_, lambda x: x < F.lit(bound))))
    kept = F.when((F.size(low) == 0) & (F.size(all_) > 0), F.array(F.array_min(all_))).otherwise(F.col(low))
    return df.withColumn(name, F.array_sort(kept)).drop(h, all_, low)


def likeness(a: str, b: str) -> Column:
    """The share of the smaller sketch's hashes that the other one has, 0 to 1.

    This estimates containment, so a passage is found in a much longer text. Two
    empty sketches give 1, one of them gives 0.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def fingerprint(sketch: str) -> Column:
    """The sketch as text: its hashes in order, 16 hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def _shelf(docs: DataFrame) -> Column:
    """A number that rises with ``doc_id`` and is shared by about ``_ROWS_TOGETHER`` rows.

    Up to 256 quantiles of the ids, and equal steps between two of them, so that
    neither gaps in the ids nor their number matter.
    """
    at = [k / 256 for k in range(1, 256)]
    n, low, cuts = docs.agg(F.count("doc_id"), F.min("doc_id"), F.percentile_approx("doc_id", at, 10_000)).first()
    edges = sorted({low, *(cuts or [])}) if n else [0]
    if n < _ROWS_TOGETHER * len(edges):
        edges = edges[:: max(1, -(-_ROWS_TOGETHER * len(edges) // max(n, 1)))]
    steps = max(1, n // len(edges) // _ROWS_TOGETHER)
    known = F.array(*[F.lit(e).cast("long") for e in edges])
    part = F.size(F.filter(known, lambda e: e <= F.coalesce(F.col("doc_id"), F.lit(edges[0]))))
    if steps == 1:
        return part.cast("long")
    width = F.array(*[F.lit(max(1, -(-(b - a) // steps))).cast("long") for a, b in zip(edges, [*edges[1:], edges[-1] + steps])])
    step = F.floor((F.col("doc_id") - F.get(known, part - 1)) / F.get(width, part - 1))
    return part.cast("long") * steps + F.least(F.coalesce(step, F.lit(0)), F.lit(steps - 1))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next document in descending ``doc_id``.

    After the last comes the first. Null texts count as empty. The texts are shuffled
    once, into shelves of neighbouring ids; each shelf also gets the first document of
    the next one, so no task needs more than a shelf.
    """
    shelf = _shelf(docs)
    rows = docs.select(shelf.alias("shelf"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tops = rows.groupBy("shelf").agg(F.max("doc_id").alias("top"))
    everywhere = Window.partitionBy(F.lit(0))
    into = F.coalesce(F.lead("shelf").over(Window.orderBy("shelf")), F.min("shelf").over(everywhere))
    tops = stored(tops.select("top", into.alias("into")), "shelf-tops")
    lent = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(tops, F.col("doc_id") == F.col("top"))
    both = rows.withColumn("lent", F.lit(False)).unionByName(lent.select(F.col("into").alias("shelf"), "doc_id", "text", F.lit(True).alias("lent")))
    order = Window.partitionBy("shelf").orderBy("lent", F.col("doc_id").desc_nulls_last(), "text")
    found = both.withColumn("next_text", F.lead("text").over(order)).where("not lent")
    return found.select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))
