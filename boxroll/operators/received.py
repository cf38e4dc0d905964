"""Which references were ever received, kept small however many there are.

References grow with arrival, so a set of them is mostly one long run. The set is
a bitmap in which a row stands for a run of equal 64-bit words: a gapless delivery
of any length takes one row for its middle and one for each ragged end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.operators.readings import dedupe_references

#: Words ``first`` to ``last`` of a block of 2**20 references all equal ``bits``.
RECEIVED = "block bigint, first int, last int, bits bigint"
_BLOCK_BITS = 20
# Rows that the table of repeated references has at most, each for 64 of them.
_REPEAT_SLOTS = 1 << 19


def _places(reference: Column) -> dict[str, Column]:
    inside = reference.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    return {
        "block": F.shiftright(reference, _BLOCK_BITS),
        "word": F.shiftright(inside, 6).cast("int"),
        "bit": F.call_function("shiftleft", F.lit(1).cast("long"), inside.bitwiseAND(F.lit(63)).cast("int")),
    }


def reference_words(rows: DataFrame) -> DataFrame:
    """The references of ``rows`` in 64-bit words: those that occur at all, those that occur an odd number of times, and the number of rows.

    This is all that :func:`add_received` and :func:`dedupe_stored` look up in the rows first. It
    is small, so a caller of both writes it once.
    """
    place = _places(F.col("reference"))
    return rows.where(F.col("reference").isNotNull()).groupBy(place["block"].alias("block"), place["word"].alias("word")).agg(
        F.bit_or(place["bit"]).alias("bits"), F.bit_xor(place["bit"]).alias("odd"), F.count(F.lit(1)).alias("rows")
    )


def add_received(received: DataFrame, rows: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """The set ``received`` with the references of ``rows`` added. Only blocks that these fall into change.

    ``words`` are the :func:`reference_words` of ``rows``, if they are known already.
    """
    new = (reference_words(rows) if words is None else words).select("block", "word", "bits")
    touched = new.select("block").distinct()
    old = received.join(touched, "block", "left_semi").select("block", F.explode(F.sequence("first", "last")).alias("word"), "bits")
    words = new.unionByName(old).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    # Along a run of equal words, the word's number and its place grow in step.
    run = F.col("word") - F.row_number().over(Window.partitionBy("block", "bits").orderBy("word"))
    runs = words.withColumn("run", run).groupBy("block", "bits", "run").agg(F.min("word").alias("first"), F.max("word").alias("last"))
    return runs.select("block", "first", "last", "bits").unionByName(received.join(touched, "block", "left_anti"))


def never_received(rows: DataFrame, received: DataFrame) -> DataFrame:
    """The ``rows`` whose reference is not in the set, repeats among them kept."""
    place = _places(F.col("reference"))
    known = received.select(*[F.col(c).alias(f"_{c}") for c in ("block", "first", "last", "bits")])
    held = (place["block"] == F.col("_block")) & place["word"].between(F.col("_first"), F.col("_last")) & (F.col("_bits").bitwiseAND(place["bit"]) != 0)
    return rows.join(known, held, "left_anti")


def _slot(block: Column, word: Column) -> Column:
    return F.pmod(F.shiftleft(block, _BLOCK_BITS - 6) + word, F.lit(_REPEAT_SLOTS).cast("long"))


def _repeats(words: DataFrame) -> DataFrame:
    """The references that occur more than once, as a bitmap of bounded size in which different references may share a bit."""
    bits = F.col("bits")
    # What occurs twice cancels out in ``odd``. More rows than that explains mean that a reference came three times or more.
    even = bits.bitwiseAND(F.bitwise_not("odd"))
    repeated = F.when(F.col("rows") == F.bit_count(bits) + F.bit_count(even), even).otherwise(bits)
    slots = words.select(_slot(F.col("block"), F.col("word")).alias("_slot"), repeated.alias("_repeated"))
    return slots.where(F.col("_repeated") != 0).groupBy("_slot").agg(F.bit_or("_repeated").alias("_repeated"))


def dedupe_stored(rows: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """As :func:`~boxroll.operators.readings.dedupe_references`, for rows that are cheap to read again, such as those of files.

    Redeliveries are few. A first look at the references alone finds those that may repeat,
    and only their rows are shuffled and compared; all others stay where they lie. ``words`` are the
    :func:`reference_words` of ``rows``, or of more rows, if they are known already.
    """
    place = _places(F.col("reference"))
    repeats = F.broadcast(_repeats(reference_words(rows) if words is None else words))
    marked = rows.join(repeats, _slot(place["block"], place["word"]) == F.col("_slot"), "left")
    again = F.coalesce(F.col("_repeated").bitwiseAND(place["bit"]) != 0, F.col("reference").isNull())
    once, repeated = (marked.where(c).select(*rows.columns) for c in (~again, again))
    return once.unionByName(dedupe_references(repeated))
