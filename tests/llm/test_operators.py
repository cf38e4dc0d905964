"""Operators on small made-up texts against plain versions of what they compute."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boxroll.llm import extraction, idfile, mixing, neighbours, packing, portions, repeats, simhash, sketch, toxicity, urls
from boxroll.llm.suffixes import common_prefixes, suffix_array
from boxroll.llm.tokens import WordIds


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        s = rng.integers(0, rng.integers(1, 5), rng.integers(0, 30)).tolist()
        order = suffix_array(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        shared = common_prefixes(s, order)
        assert all(s[a : a + n] == s[b : b + n] for a, b, n in zip(order, order[1:], shared[1:]))


def test_repeated_bytes_go_everywhere(spark, odd_documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    often = Counter(b[i : i + 200] for _, b in texts for i in range(len(b) - 199))
    want = []
    for i, b in texts:
        gone = {k for a in range(len(b) - 199) if often[b[a : a + 200]] > 1 for k in range(a, a + 200)}
        want.append((i, bytes(c for k, c in enumerate(b) if k not in gone)))
    found = repeats.without_repeats(odd_documents).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(want)


def test_crowded_anchors_give_the_same_parts(spark, odd_documents, monkeypatch):
    want = {r.row: sorted(repeats._merged(r.parts)) for r in repeats.find_repeats(odd_documents).collect()}
    monkeypatch.setattr(repeats, "_MOST_TOGETHER", 1)
    assert {r.row: sorted(repeats._merged(r.parts)) for r in repeats.find_repeats(odd_documents).collect()} == want


def test_near_duplicates_reach_all_close_fingerprints(spark):
    rng = np.random.default_rng(1)
    values = [0, 1, 3, 7, 1 << 63, *(int(x) for x in rng.integers(0, 1 << 62, 20))]
    values += [v ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) for v in values[5:]]
    signed = sorted({(v + (1 << 63)) % (1 << 64) - (1 << 63) for v in values})
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {(min(r), max(r)) for r in found} == want


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_documents).collect()}
    assert (found[0], found[1], found[2], found[5], found[8]) == (0, 0, 0, 4, 6)
    assert simhash.keep_one_of_each(odd_documents).columns == odd_documents.columns


def test_one_of_each_text_outlives_both_kinds_of_deduplication(spark):
    # Made-up texts of over 200 bytes under repeated and null ids.
    a, b, c, d = (" ".join(f"{x}{k * k % 97}" for k in range(100)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (2, a), (None, b), (None, b), (3, c), (3, d), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeats.strip_repeats(simhash.keep_one_of_each(docs)).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [(a, 1), (b, None), (c, 3), (d, 3)]


def test_mix_meets_targets(spark, odd_documents):
    sizes = mixing.document_sizes(odd_documents)
    rows = mixing.with_copies(sizes, mixing.source_rates(sizes)).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.copies <= 2 for r in rows)
    per = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in per.values()) == pytest.approx(1.5 * sum(s for s, _ in per.values()))
    assert mixing.mix(odd_documents).columns == odd_documents.columns


def test_fingerprints_of_neighbours(spark, odd_documents):
    pairs = sketch.with_next_text(odd_documents.where("doc_id <> 4"))
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    order = sorted(set(texts) - {4}, reverse=True)
    assert {r.doc_id: r.next_text for r in pairs.collect()} == {a: texts[b] for a, b in zip(order, [*order[1:], order[0]])}
    rows = sketch.with_sketch(sketch.with_sketch(pairs, "text", "a"), "next_text", "b").withColumn("same", sketch.likeness("a", "a"))
    assert {r.same for r in rows.collect()} == {1.0}


def test_short_texts_are_found_in_longer_ones(spark):
    # Made-up texts of ten shingles, each inside a longer one.
    rows = [(k, " ".join(f"w{k}x{n}" for n in range(20, 34)), " ".join(f"w{k}x{n}" for n in range(200))) for k in range(200)]
    pairs = spark.createDataFrame(rows, "doc_id long, short string, long string")
    found = sketch.with_sketch(sketch.with_sketch(pairs, "short", "a"), "long", "b").select(sketch.likeness("a", "b").alias("x"))
    assert found.where("x = 1").count() >= 198


def test_word_ids_equal_whole_texts(tokenizers, odd_documents):
    texts = [r.text or "" for r in odd_documents.collect()]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids = WordIds(f"{tokenizers}/{name}")
        for text in [*texts, " a", "a  b", "a\n\nb", "a \nb", "a\tb", "it's, don't. x", "a%, b", "é, e", "<|endoftext|> a"]:
            assert ids.encode(text) == ids.whole(text), text[:50]


def test_packing_places_every_token_once(spark, tokenizers, odd_documents):
    pieces = packing.token_pieces(odd_documents, f"{tokenizers}/byte_bpe_50k.json", size=64)
    sequences = defaultdict(list)
    for r in packing.pack(pieces, 64).collect():
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    total = pieces.agg(F.sum("length")).first()[0]
    assert len(sequences) <= total / 64 * 1.1 + 1


def test_pipeline_packs_the_ids_of_every_document(spark, tokenizers, odd_documents):
    texts = defaultdict(dict)
    for r in corpus_pipeline.pack_sequences(spark, odd_documents.where("doc_id <> 4"), "").collect():
        texts[r.doc_id][r.start] = bytes(r.ids)
    encode = WordIds(f"{tokenizers}/byte_bpe_50k.json").encode
    want = {r.doc_id: encode(r.text or "") + bytes(4) for r in odd_documents.collect() if r.doc_id != 4}
    assert {i: b"".join(parts[k] for k in sorted(parts)) for i, parts in texts.items()} == want


def test_token_files_round_trip(spark, tokenizers, odd_documents, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    idfile.write_ids(odd_documents, f"{tmp_path}/ids", path)
    rows = sorted(idfile.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    want = sorted((r.doc_id, r.text or "") for r in odd_documents.collect())
    encode = WordIds(path).encode
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [(i, encode(t) + b"\1\0\0\0") for i, t in want]
    ids = np.where(np.arange(5000) % 50, np.arange(5000) % 7, 2**32 - 1).astype(np.uint32)
    assert (idfile.decode_ids(idfile.encode_ids(ids)) == ids).all()


def test_main_text_leaves_out_the_frame(spark):
    # Made-up pages of one site.
    page = "<title>t</title><nav><ul><li><a href=x>Menu</a></ul></nav><article><h1>T {0} &amp; b</h1><p>One <b>two</b><p>x {0}<section class=comments><p>no</section></article><footer>f {0}"
    pages = spark.createDataFrame([(k, "http://a.b/c", page.format(k)) for k in range(4)] + [(9, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert found == {**{k: f"T {k} & b\nOne two\nx {k}" for k in range(4)}, 9: ""}


def test_main_text_of_pages_unlike_the_rest_of_their_site(spark):
    # Made-up pages: most mark an article, one of the same site doesn't.
    rows = [(k, f"<div>Menu</div><article><p>Text {k}</article>") for k in range(4)] + [(4, "<div><p>Plain text</div><div><p>and more</div>"), (5, "<article></article><p>After")]
    for url in ("http://a.b/c", None):
        pages = spark.createDataFrame([(k, url, html) for k, html in rows], "page_id long, url string, html string")
        found = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
        assert found == {**{k: f"Text {k}" for k in range(4)}, 4: "Plain text\nand more", 5: "After"}


def test_texts_of_different_elements_stay_apart(spark):
    # Made-up pages: a quotation stands where the others have links.
    rows = [(k, f"<ul><li><a href=x>Link {k}</a></ul><p>Text {k}") for k in range(4)] + [(4, "<blockquote>Quotation</blockquote><p>Text 4")]
    pages = spark.createDataFrame([(k, "http://a.b/c", html) for k, html in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert found == {**{k: f"Text {k}" for k in range(4)}, 4: "Quotation\nText 4"}


def _texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in extraction.extract_text(pages).collect()}


def test_many_layouts_of_a_site_share_a_frame(spark):
    # Made-up pages of one site, each with a layout of its own.
    rows = [(k, "http://a.b/c", f"<div>Frame</div><div class={chr(97 + k // 26)}{chr(97 + k % 26)}x><p>Text {k}</div>") for k in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    own, family = extraction.infer_wrappers(extraction.read_pages(pages).where("wrapper is not null"))
    assert own.count() == 300 and [json.loads(r.wrapper)[1] for r in family.collect()] == [300]
    assert _texts(spark, rows) == {k: f"Text {k}" for k in range(300)}


def test_pages_of_other_layouts_change_nothing(spark):
    # Made-up pages: a site of one layout, then the same site with a hundred others, one of them with the frame's elements.
    site = [(k, "http://a.b/c", f"<div class=top>Frame</div><section><p>Text {k}</section>") for k in range(4)]
    others = [(100 + k, "http://a.b/c", f"<{'h2' if k % 2 else 'div class=top'}>Head {k}</div><section class=k{chr(97 + k % 26)}><p>Other {k}</section>") for k in range(100)]
    want = {k: f"Text {k}" for k in range(4)}
    assert _texts(spark, site) == want
    found = _texts(spark, site + others)
    assert {k: found[k] for k in want} == want
    assert found[100] == "Head 0\nOther 0"


def test_names_are_judged_as_a_whole(spark):
    # Made-up pages, with and without a marked article.
    inside = "<h1>T {0}</h1><div class=side-note>Note {0}</div><section class=share-prices>Prices {0}</section><div class='share-buttons'>no</div><div id=comments>no {0}</div>"
    text = "T {0}\nNote {0}\nPrices {0}"
    assert _texts(spark, [(k, "http://a.b/c", f"<article>{inside.format(k)}</article><div>after") for k in range(3)]) == {k: text.format(k) for k in range(3)}
    plain = "<div class=content>One {0}</div><div>Two {0}</div><div class=site-footer>no {0}</div>"
    assert _texts(spark, [(k, "http://a.b/c", plain.format(k)) for k in range(3)]) == {k: f"One {k}\nTwo {k}" for k in range(3)}


def test_copies_of_a_page_are_no_frame(spark):
    # Made-up pages: one page ten times, and a notice that all articles of another site hold.
    assert set(_texts(spark, [(k, "http://a.b/c", "<div>One</div><p>Two") for k in range(10)]).values()) == {"One\nTwo"}
    rows = [(k, "http://d.e/f", f"<article><p>Text {k}</p><div>We are hiring</div></article>") for k in range(10)]
    assert _texts(spark, rows) == {k: f"Text {k}" for k in range(10)}


def test_no_pages_give_no_texts(spark):
    assert _texts(spark, []) == {}


def test_rules_decide_urls(spark):
    pages = spark.createDataFrame([(1, "http://A.example.net/en/1?x=1"), (2, "http://b.net/x"), (3, None), (4, "nothing")], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, {"net/": "block", "example.net/en/": "allow"}).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("b.net", "/x", "net/", "block")
    assert found[3][:3] == found[4][:3] == ("", "", None)


def test_nearest_vectors_are_found(spark):
    x = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), neighbours.fit_codes(vectors)).collect():
        found[r.query_id].add(r.vec_id)
    hits = sum(len(found[q] & set((((x - x[q]) ** 2).sum(1)).argsort()[1:11].tolist())) for q in range(0, 1500, 100))
    assert set(found) == set(range(0, 1500, 100)) and hits >= 0.9 * 150


def test_toxic_words_are_learned_and_located():
    # Made-up texts in which one word marks toxicity.
    rng = np.random.default_rng(0)
    plain = [" ".join(f"word{k}" for k in rng.integers(0, 50, 40)) for _ in range(200)]
    marked = [t + " nasty. word1" if k % 4 == 0 else t for k, t in enumerate(plain)]
    model = toxicity.train(marked, [int(k % 4 == 0) for k in range(200)])
    chances = model.words([t.split() for t in ("word1 nasty word2", "word1 word2", "")], model.emissions())
    assert (model.scores(chances) > 0.5).tolist() == [True, False, False]
    assert toxicity._spans("word1 nasty word2", "word1 nasty word2".split(), chances[0]) == [{"start": 6, "stop": 11}]


def test_empty_tables(spark, odd_documents):
    empty = odd_documents.limit(0)
    assert mixing.mix(empty).count() == simhash.near_duplicates(empty).count() == repeats.without_repeats(empty).count() == 0
    assert sketch.with_next_text(empty).count() == 0


def _plain_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares ``total`` by weight, one full source at a time."""
    targets, left = [0.0] * len(sizes), {k for k, n in enumerate(sizes) if n}
    while left:
        level = (total - sum(targets)) / sum(weights[k] for k in left)
        full = {k for k in left if level * weights[k] > most * sizes[k] * (1 + 1e-12)}
        for k in full or left:
            targets[k] = most * sizes[k] if full else level * weights[k]
        left = left - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100] * 6, [10, 500, 20, 1, 300], [0, 7, 7], [5]])
def test_targets_share_the_excess_by_weight(spark, sizes):
    rows = [(1, " ".join(["w"] * n), chr(97 + k)) for k, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.source: r.target for r in mixing.source_rates(mixing.document_sizes(docs)).collect()}
    want = _plain_targets(sizes, [(3, 1, 2)[k % 3] for k in range(len(sizes))], 1.5 * sum(sizes), 2.0)
    assert [found[chr(97 + k)] for k in range(len(sizes))] == pytest.approx(want)


def test_documents_without_an_id_draw_apart(spark):
    rows = [(None, f"some words {k}", s) for k in range(400) for s in "abc"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs)
    per = mixing.with_copies(sizes, mixing.source_rates(sizes)).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    assert all(r.taken == pytest.approx(r.target, rel=0.02) for r in per.collect())


def test_special_markers_get_their_own_id_or_are_spelled_out(tokenizers):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(f"{tokenizers}/{name}")
        text = "An end <|endoftext|> in a text"
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(WordIds(f"{tokenizers}/{name}").encode(text), "<u4").tolist() == want
        assert np.frombuffer(WordIds(f"{tokenizers}/{name}", spell_markers=True).encode(text), "<u4").size > len(want)


def test_columns_named_like_helpers_are_kept(spark, odd_documents):
    docs = odd_documents.where("doc_id <> 4").selectExpr("*", "doc_id * 2 AS _row", "'p' AS _parts")
    left = repeats.strip_repeats(simhash.keep_one_of_each(docs))
    assert left.columns == docs.columns
    assert all(r["_row"] == 2 * r.doc_id and r["_parts"] == "p" for r in left.collect())


def test_batches_are_cut_by_the_bytes_of_their_texts():
    texts = ["a" * 10, None, "é" * 30, "", "b"]
    batch = pa.RecordBatch.from_pydict({"k": list(range(5)), "t": texts})
    parts = [p.to_pydict() for p in portions.cut(batch, 12)]
    assert [p["k"] for p in parts] == [[0, 1], [2], [3, 4]] and sum((p["t"] for p in parts), []) == texts
    assert [p.num_rows for p in portions.cut(batch.slice(1, 2), 1000)] == [2]
