"""The operators applied to the tables of a data folder.

Each function is ``(spark, data_dir) -> DataFrame`` and reads ``documents``, ``pages``,
``embeddings`` and ``labels`` whole. Results are digests with one row per document, page
or match; the operators' own modules return texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.llm import extraction, idfile, merkle, mixing, neighbours, packing, phrases, repeats, simhash, sketch, topscores, toxicity, urls
from boxroll.llm.storage import stored
from boxroll.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = stored(mixing.document_sizes(_table(spark, data_dir, "documents")), "document-sizes")
    mixed = mixing.with_copies(sizes, mixing.source_rates(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it likens the document to the next and to a text half replaced by that."""
    pairs = sketch.with_next_text(_table(spark, data_dir, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = pairs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    rows = sketch.with_sketch(rows, "text", "own").drop("text")
    rows = sketch.with_sketch(rows, "edited", "after").drop("edited")
    rows = sketch.with_sketch(rows, "next_text", "next").drop("next_text")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sketch.fingerprint("own").alias("fingerprint"),
        sketch.fingerprint("after").alias("edited_fingerprint"),
        sketch.likeness("own", "after").alias("near_edited"),
        sketch.likeness("own", "next").alias("near_next"),
    )


def token_pieces(docs: DataFrame, spell_markers: bool = False) -> DataFrame:
    """The token ids of ``docs`` in pieces of at most 2048."""
    return packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), spell_markers=spell_markers)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document's token pieces in sequences of 2048 tokens, with a checksum in place of their ids."""
    pieces = token_pieces(_table(spark, data_dir, "documents"))
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to files and reads each document's back."""
    path = scratch_dir(spark, "token-ids")
    idfile.write_ids(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return idfile.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that saw the labels of four in five documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.fit(docs, labels, ~held_out)
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Which sites' pages to take or leave.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL."""
    return urls.judge(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), neighbours.fit_codes(vectors))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur again."""
    found = repeats.without_repeats(_table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["stop"] - part["start"])
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's hash, its proof in a Merkle tree a language, and whether the proof exposes altered documents.

    To try the proofs, one document in seven (by the checksum of its id) is taken to claim
    one character more than it has.
    """
    docs = _table(spark, data_dir, "documents")
    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 0
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    claimed = {"n_chars": F.col("n_chars") + altered.cast("long")}
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.row_hash(*[F.col(c) for c in fields]).alias("leaf"),
        merkle.row_hash(*[claimed.get(c, F.col(c)) for c in fields]).alias("claimed"),
    )
    proven = merkle.manifest(leaves, "lang", "doc_id").withColumn("folded", merkle.fold(F.col("claimed"), F.col("proof")))
    return proven.select(
        "doc_id",
        *[merkle.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def highest_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product with every fiftieth one, among all, in whole numbers."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topscores.quantized("embedding").alias("vector"))
    return topscores.highest_products(vectors, vectors.where("vec_id % 50 = 0"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
