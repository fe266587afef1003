"""Corpus operators against brute force, exact round trips and held-out accuracy.  All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valora.llm import similarity
from valora.llm.decontamination import find_benchmark_passages, hit_words
from valora.llm.extraction import extract_main_text, extract_pages
from valora.llm.packing import pack_documents
from valora.llm.quality import learn_quality
from valora.llm.search import Best, top_inner_products
from valora.llm.sharding import shard_by_bytes
from valora.llm.tokens import encode
from valora.llm.training_order import permute, training_order

ODD = [(None, "no id at all"), (7, None), (8, ""), (9, " \n\t "), (10, "One"), (10, "One"), (11, "one  TWO"), (12, "日本 語 x <|endoftext|>")]


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, exact copies and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 6))) for _ in range(300)]
    out = list(ODD)
    for i in range(100, 180):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 120))]
        out.append((i, " ".join(text)))
        for copy in range(rng.randrange(4)):
            near = list(text)
            for _ in range(copy):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append((1000 + 10 * i + copy, " ".join(near)))
    return out + [(5000, " ".join(rng.choice(words) for _ in range(20000)))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_links_equal_those_of_all_pairs(docs, rows, width, percent, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if (w := split(t)) else set() for _, t in rows]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted(((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows))), key=repr)
    assert sorted(map(tuple, similarity.link_similar_texts(docs, width=width, percent=percent).collect()), key=repr) == expected


def test_shards_are_even_and_gapless(docs, rows):
    many = docs.where("coalesce(doc_id, 0) <> 5000").crossJoin(docs.sparkSession.range(5))
    out = shard_by_bytes(many, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, F.col("text"), F.col("doc_id"), 4).toPandas()
    sizes = (out["text"].fillna("").str.encode("utf-8").str.len() + 1).groupby(out["shard"]).sum()
    assert len(out) == 5 * (len(rows) - 1) and len(sizes) == 4
    assert sizes.max() - sizes.min() <= 2 * 800
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])
    assert shard_by_bytes(many.limit(0), F.lit(1), F.col("text"), F.col("doc_id"), 4).count() == 0


def test_pieces_give_back_every_id(docs, rows):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary.encode_special_tokens = True
    assert all(encode(t).tolist() == vocabulary.encode(t or "", add_special_tokens=False).ids for _, t in rows)
    pieces = pack_documents(docs, size=256).toPandas()
    total = sum(len(encode(t)) + 1 for _, t in rows)
    assert pieces["length"].sum() == total
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in windows)
    assert (windows["length"].sum() < 256).sum() <= 3 and windows["length"].sum().max() == 256
    long = pieces[pieces["doc_id"] == 5000].sort_values("start")
    assert b"".join(long["ids"]) == np.append(encode(rows[-1][1]), 0).astype("<u4").tobytes()


def test_training_order_holds_every_sequence_once(docs, rows):
    out = training_order(docs, size=64).toPandas().sort_values("slot")
    assert out["slot"].tolist() == list(range(len(out)))
    assert out["n_tokens"].sum() == sum(len(encode(t)) + 1 for _, t in rows)
    assert all(zlib.crc32(i) == c for i, c in zip(out["ids"], out["ids_crc32"]))
    for n in (1, 2, 1000, 1025):
        assert sorted(permute(np.arange(n), n, 9)) == list(range(n))


def test_benchmark_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None), (4, "!")], "item_id long, text string")
    texts = [(1, f"x {item.upper()} y"), (2, "alpha beta gamma"), (3, "a short-item here. Short item"), (4, None), (4, f"{item[6:]} mu")]
    found = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), benchmark)
    got = found.select("doc_id", "n_words", hit_words("spans"), "item_ids").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 13, 11, ["1"]), (2, 3, 0, []), (3, 6, 4, ["2"]), (4, 0, 0, []), (4, 11, 10, ["1"])]


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    vectors = [(i, [float(i % 7), 1.0]) for i in range(0, 300)] + [(100, [2.0, 1.0]), (301, None), (302, [None, 1.0]), (303, [float("nan"), 1.0]), (None, [9.0, 9.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    usable = [(i, [int(1024 * x) for x in v]) for i, v in vectors[:301]]
    expected = []
    for at, (query, q) in enumerate(usable):
        if query % 100 == 0:
            best = sorted((-(q[0] * v[0] + q[1] * v[1]), i) for k, (i, v) in enumerate(usable) if k != at)[:10]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_inner_products(frame).collect())) == sorted(expected)


def test_a_task_keeps_only_the_best_candidates_of_all_its_tiles():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (900, 4))  # few distinct products, so many ties
    queries = np.arange(0, 900, 100)
    best = Best(len(queries), 5)
    for tile in np.array_split(rng.permutation(900), 30):
        best.add(vectors[queries], queries, vectors[tile], tile, tile)
        assert len(best.found[0]) <= 5 * len(queries)
    expected = [(i, -s, c) for i, q in enumerate(queries) for s, c in sorted((-int(vectors[q] @ vectors[c]), c) for c in range(900) if c != q)[:5]]
    assert list(zip(*(x.tolist() for x in best.found[:3]))) == expected


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<body><div id=header>Site, name</div><div class='cookie-notice'>We, use, cookies</div><article><h1>A &lt;b&gt;</h1><p>First, with\n a "
            "<a href=x>link</a>, here.<p>Second<br>line.</article><div class=comments><p>Nice, nice, nice</div><footer>(c)</footer>")
    assert extract_main_text(page) == "A <b>\nFirst, with a link, here.\nSecond line."
    out = extract_pages(spark.createDataFrame([(1, "u", None), (2, "u", page)], "page_id long, url string, html string"))
    assert {(r.page_id, r.n_chars) for r in out.collect()} == {(1, 0), (2, 44)}


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "{}"])
def test_long_articles_keep_their_headings_lists_and_tables(around):
    text = "Some words, and more of them, that stand in a paragraph, one of many, and say little."
    parts = [f"<div>{f'<p>{text}</p>' * 60}</div>", "<h2>More</h2>", "<ul><li>one<li>two</ul>", "<table><tr><td>cell</table>", "<pre>code</pre>"]
    page = "<body><div class=nav>Home</div>" + around.format("<h1>Headline</h1>" + "".join(parts) + "<ul><li><a>x</a><li><a>y</a></ul>") + "<footer>(c)</footer>"
    assert extract_main_text(page).split("\n") == ["Headline", *[text] * 60, "More", "one", "two", "cell", "code"]


@pytest.mark.parametrize("around", ["<div class=content-sidebar-wrap>{}</div>", "<div id=layout-with-sidebar>{}</div>", "<form>{}</form>"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_articles_stay_when_what_is_around_them_is_named_like_a_sidebar(around, tag):
    page = f"<{tag}><p>The text, of the page.</p></{tag}><div class=sidebar><p>Aside</p></div>"
    assert extract_main_text("<body>" + around.format(page)) == "The text, of the page."
    others = f"<{tag}><p>Short text, here.</p></{tag}><div class=comments>{'<p>Nice, nice.</p>' * 5}</div>"
    assert extract_main_text("<body>" + others) == "Short text, here."


def test_short_articles_stay_among_long_comments_and_footers():
    article = "<div><h2>Title</h2><p>A short text, no more.</p></div>"
    for around in ("<div class=comments>{}</div>", "<footer>{}</footer>", "<div id=page-footer>{}</div>"):
        page = f"<body>{article}{around.format('<p>Nice, nice, and a rather long remark on it.</p>' * 30)}"
        assert extract_main_text(page) == "Title\nA short text, no more."


def test_everyday_words_and_headers_inside_an_article_stay():
    page = ("<body><header><p>Site</p></header><article><header><h1>Headline</h1></header><p class=share-price>Shares fell, again.</p><p>Text, more text.</p>"
            "<p class=social-history>History, too.</p><div class=share-buttons>Tell a friend</div></article>")
    assert extract_main_text(page) == "Headline\nShares fell, again.\nText, more text.\nHistory, too."


def test_benchmark_items_without_an_id_are_found(spark):
    benchmark = spark.createDataFrame([(None, "one two three"), (1, "three four")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x one two three four"), (2, "one two three"), (3, "one")], "doc_id long, text string")
    found = find_benchmark_passages(docs, benchmark).select("doc_id", hit_words("spans"), "item_ids", "longest_match")
    assert sorted(map(tuple, found.collect())) == [(1, 4, ["1"], 3), (2, 3, [], 3), (3, 0, [], 0)]


def test_benchmark_passages_like_a_search_word_by_word(spark):
    rng = random.Random(11)
    say = lambda n: [rng.choice("abc") for _ in range(n)]
    prompt = say(14)
    items = [prompt + say(rng.randrange(9)) for _ in range(40)] + [say(rng.randrange(1, 16)) for _ in range(20)]
    texts = [say(rng.randrange(60)) + rng.choice([[], prompt * 3, items[3], prompt[:11]]) + say(rng.randrange(5)) for _ in range(150)]
    expected = []
    for text in texts:
        hit, found, longest = set(), set(), 0
        for number, item in enumerate(items):
            width = min(10, len(item))
            for at in range(len(text)):
                for start in range(len(item) - width + 1):
                    if text[at:at + width] == item[start:start + width]:
                        hit.update(range(at, at + width))
                        found.add(str(number))
                        n = width
                        while n < len(item) - start and text[at + n:at + n + 1] == item[start + n:start + n + 1]:
                            n += 1
                        longest = max(longest, n)
        expected.append((len(text), len(hit), sorted(found), longest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(2)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = find_benchmark_passages(docs, benchmark).withColumn("n_hit", hit_words("spans")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids, r.longest_match) for r in rows] == expected
    assert all(a.stop < b.start for r in rows for a, b in zip(r.spans, r.spans[1:]))


def test_quality_is_learned_from_all_parts_of_texts_and_from_all_ids(spark):
    rng = random.Random(6)
    kinds = ["qq xx zz vv jj kk".split(), "the of and to in is that".split()]
    say = lambda good, n: " ".join(rng.choice(kinds[good]) for _ in range(n))
    data = [(i, "same start " * 20 + say(i % 2, 2000), i % 2) for i in range(1, 81)] + [(0, "a copy", 0)] * 300
    frame = spark.createDataFrame(data, "doc_id long, text string, quality int")
    model = learn_quality(frame, frame, F.lit(True), sample_rows=100, sample_chars=200)
    assert model.score([say(1, 60).encode() for _ in range(20)]).min() > 0.5 > model.score([say(0, 60).encode() for _ in range(20)]).max()
