"""A Merkle manifest of a dataset: one hash for all its rows, and for each row the proof that it is among them.

Rows become leaves of one binary tree a group, and the groups' roots leaves of a last
tree. Every level of a tree is a table of its nodes, joined with itself on the sibling's
position. So no task ever holds a tree, and one that covers most rows costs no more
than many small ones. A node without a sibling is hashed alone.

Hashes are SHA-256 over the lowercase hex text of what they cover, stored as 32 bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.llm.storage import stored

#: One step of a proof: the sibling (null for a node without one), and whether it stands left.
_STEP = "array<struct<sibling:binary,left:boolean>>"


def hex_text(digest: Column) -> Column:
    """A stored hash as lowercase hex text."""
    return F.lower(F.hex(digest))


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_hash(*values: Column) -> Column:
    """The hash of a row: each value as its length in bytes, ``:`` and its text, or ``-`` if null.

    The lengths keep rows apart whose texts would join up to the same string.
    """
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of a ``proof`` lead to."""

    def up(below: Column, step: Column) -> Column:
        own, other = hex_text(below), F.coalesce(hex_text(step["sibling"]), F.lit(""))
        return _hash(F.when(step["left"], F.concat(other, own)).otherwise(F.concat(own, other)))

    return F.aggregate(proof, leaf, up)


def siblings(proof: Column) -> Column:
    """The hex texts of a proof's siblings, from the leaf up, in one string."""
    return F.array_join(F.transform(proof, lambda step: hex_text(step["sibling"])), "")


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, the root of their group's tree, the common ``root`` and ``proof``.

    ``leaves`` holds each row's hash in the column ``leaf``; the three new names must be
    free. Groups stand in the order of their UTF-8 bytes and leaves in that of ``order``,
    both null first; rows alike in ``order`` stand by their hash. Repeated rows are leaves
    of their own, and an empty table stays empty.
    """
    trees = _in_order(leaves, group, [order, "leaf"])
    roots, paths = _climb(trees.select("tree", "at", "n", F.col("row.leaf").alias("hash")))
    subroots = stored(roots, "subroots")
    forest = _in_order(subroots, None, ["tree"])
    tops, ways = _climb(forest.select("tree", "at", "n", F.col("row.hash").alias("hash")))
    above = forest.join(ways, ["tree", "at"], "left").join(tops.withColumnRenamed("hash", "root"), "tree")
    above = stored(above.select(F.col("row.tree").alias("tree"), F.col("row.hash").alias("subroot"), "root", F.col("path").alias("rest")), "tree-proofs")
    proof = F.concat(*[F.coalesce(F.col(c), F.array().cast(_STEP)) for c in ("path", "rest")])
    return trees.join(paths, ["tree", "at"], "left").join(above, "tree").select("row.*", "subroot", "root", proof.alias("proof"))


def _in_order(rows: DataFrame, group: str | None, order: list[str]) -> DataFrame:
    """Each ``row`` with its ``tree`` (a number that grows with ``group``), its place ``at`` there, from 0, and the tree's size ``n``.

    Rows are sorted over all tasks at once. A row's place is its place in its task and
    what the tasks before hold of its group, so a group may be larger than any task.
    """
    keys = [F.col(f"`{c}`").alias(f"key{k}") for k, c in enumerate(order)]
    named = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), (F.col(f"`{group}`") if group else F.lit(0)).alias("group"), *keys)
    by = ["group", *[f"key{k}" for k in range(len(order))]]
    laid = named.repartitionByRange(*by).sortWithinPartitions(*by).select("row", "group", F.monotonically_increasing_id().alias("place"))
    laid = stored(laid, "rows-in-order").withColumn("task", F.shiftright("place", 33))
    parts = laid.groupBy("group", "task").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("group")
    before = F.sum("held").over(whole.orderBy("task")) - F.col("held")
    starts = stored(
        parts.select(
            F.col("group").alias("_group"),
            F.col("task").alias("_task"),
            (before - F.col("first")).alias("shift"),
            F.min("first").over(whole).alias("tree"),
            F.sum("held").over(whole).alias("n"),
        ),
        "task-starts",
    )
    found = laid.join(starts, (F.col("task") == F.col("_task")) & F.col("group").eqNullSafe(F.col("_group")))
    return found.select("row", "tree", (F.col("place") + F.col("shift")).alias("at"), "n")


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roots (``tree``, ``hash``) over the leaves ``nodes`` (``tree``, ``at``, ``n``, ``hash``), and each leaf's ``path``.

    ``n`` counts the nodes of the tree on a level. Leaves of trees without a second one have no path.
    """
    most = nodes.agg(F.max("n")).first()[0] or 1
    odd = F.col("at").bitwiseAND(F.lit(1)) == 1
    levels, roots = [], [nodes.where("n = 1")]
    for _ in range((most - 1).bit_length()):
        nodes = nodes.where("n > 1")
        shifted = nodes.select("tree", F.col("at").bitwiseXOR(F.lit(1).cast("long")).alias("at"), F.col("hash").alias("sibling"))
        level = stored(nodes.join(shifted, ["tree", "at"], "left"), "tree-level")
        levels.append(level)
        joined = _hash(F.concat(hex_text(F.col("hash")), F.coalesce(hex_text(F.col("sibling")), F.lit(""))))
        nodes = level.where(~odd).select("tree", F.shiftright("at", 1).alias("at"), F.shiftright(F.col("n") + 1, 1).alias("n"), joined.alias("hash"))
        roots.append(nodes.where("n = 1"))
    paths = None
    for level in reversed(levels):
        steps = level.select("tree", "at", F.shiftright("at", 1).alias("up"), F.array(F.struct("sibling", odd.alias("left"))).cast(_STEP).alias("path"))
        if paths is not None:
            above = stored(paths, "tree-paths").select("tree", F.col("at").alias("up"), F.col("path").alias("rest"))
            steps = steps.join(above, ["tree", "up"], "left").withColumn("path", F.concat("path", F.coalesce("rest", F.array().cast(_STEP))))
        paths = steps.select("tree", "at", "path")
    if paths is None:
        paths = nodes.where("false").select("tree", "at", F.array().cast(_STEP).alias("path"))
    return reduce(DataFrame.unionByName, roots).select("tree", "hash"), paths
