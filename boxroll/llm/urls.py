"""Blocking URLs by rules and, where no rule applies, by boosted trees on the URL's looks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.llm.storage import stored

_FEATURES = ["n_chars", "depth", "digits", "entropy", "parameters", "suffix_rate", "suffix_known"]


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty if the URL is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, or null.

    A rule ``example.com/de/`` fits the host and all its subdomains where the path starts
    with ``/de/``. ``rules`` is a list kept by hand; each URL is held against all of it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with what the trees look at.

    Length, depth of the path, share of digits, entropy of the characters in bits, number
    of query parameters, and how the host's last label fared in training (``suffixes``).
    """
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    bits = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    looks = urls.select(
        "*",
        F.length(url).cast("double").alias("n_chars"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / n).alias("digits"),
        bits.alias("entropy"),
        F.regexp_count(url, F.lit(r"[?&][^&#]")).cast("double").alias("parameters"),
        _suffix().alias("suffix"),
    )
    rated = looks.join(F.broadcast(suffixes), "suffix", "left")
    return rated.withColumn("suffix_known", F.col("suffix_rate").isNotNull().cast("double")).fillna(0.5, ["suffix_rate"])


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def judge(pages: DataFrame, rules: Mapping[str, str], most: int = 20_000, trees: int = 20) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every URL.

    ``rules`` maps rules to verdicts; the longest that fits decides. The URLs they decide
    are the labelled examples. Boosted trees learn from at most ``most`` of them, chosen by a
    hash of the URL, and judge all others. If the rules decide no URL, or all alike, the
    others get that verdict, or else allow.
    """
    table = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    found = with_parts(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    found = found.withColumn("ruled", F.get(F.array(F.element_at(table, F.col("rule"))), F.lit(0)) if rules else F.lit(None).cast("string"))
    labelled = found.where("ruled is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))
    # Written in one file: training passes over these few rows many times.
    sample = stored(labelled.orderBy(F.xxhash64("url"), "url").limit(most).coalesce(1), "labelled-urls")
    verdicts = [r[0] for r in sample.select("label").distinct().collect()]
    if len(verdicts) < 2:
        judged = found.withColumn("verdict", F.coalesce("ruled", F.lit("block" if verdicts == [1.0] else "allow")))
        return judged.select("page_id", "host", "path", "rule", "verdict")
    # At most as many suffixes as examples, so they may be broadcast.
    suffixes = stored(sample.groupBy(_suffix().alias("suffix")).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate")), "url-suffixes")
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1).fit(assemble.transform(with_features(sample, suffixes)).select("features", "label"))
    judged = model.transform(assemble.transform(with_features(found, suffixes)))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
