"""Phrases and vector codes against plain Python versions; toxicity on texts made up for the tests."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest

from valora.llm.phrases import find_phrases
from valora.llm.toxicity import Matcher, hits_of_texts, learn_toxicity, score_toxicity
from valora.llm.vector_codes import encode_vectors


def plain_phrases(rows, least, covered, most):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= covered * c[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    # Made-up texts over few words, so that phrases overlap and scores tie; with nulls, odd spaces and repeated rows.
    rng = np.random.default_rng(5)
    words = np.array(["a", "B", "c", "Ärger", "x.y", "new", "york", "-", "'", "c,"])
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60), p=[.2, .2, .1, .05, .05, .1, .1, .1, .05, .05])), lang)
            for lang in ("en", "fr", None, "und") for _ in range(60)]
    rows += [(None, "en"), ("", None), ("new  york\tNEW\x0byork;;", "en"), ("only", "xx")] + rows[:30]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, label int")
    for least, most in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, find_phrases(docs, least=least, most=most).collect())) == plain_phrases(rows, least, 80, most)
    assert find_phrases(docs.limit(0)).collect() == []


def plain_codes(rows, parts, size, rounds):
    kept = sorted((k, [math.floor(4096 * x) for x in v]) for k, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // parts
    books = [[v[p * step:(p + 1) * step] for _, v in kept[:size]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for turn in range(rounds + 1):
        found = {k: [nearest(v[p * step:(p + 1) * step], books[p]) for p in range(parts)] for k, v in kept}
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    members = [v[p * step:(p + 1) * step] for k, v in kept if found[k][p][1] == e]
                    if members:
                        books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f), digest) for k, f in found.items()}


@pytest.mark.parametrize("large", [1.0, 1e25])
def test_vector_codes_equal_plain_k_means(spark, large):
    # Made-up vectors on a coarse grid, so that distances tie, with repeated, null, broken and, once, very large ones.
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(0, 1, 16), 1)], int(i % 3) if i % 5 else None) for i in range(150)]
    rows += [(200 + i, rows[i % 7][1], 9) for i in range(20)]
    rows += [(300, None, 1), (301, [], 1), (302, [math.nan] * 16, 1), (303, [None] * 16, 1), (304, [math.inf] + [0.0] * 15, 1), (8000, [large] * 16, 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = {r.vec_id: r for r in encode_vectors(table).collect()}
    expected = plain_codes(rows, 8, 16, 6)
    assert set(found) == set(expected)
    label = {k: c for k, _, c in rows}
    errors = {k: e if e < 2**63 else None for k, (_, e, _) in expected.items()}
    for k, (code, _, digest) in expected.items():
        total = sum(e or 0 for j, e in errors.items() if label[j] == label[k])
        assert (found[k].code, found[k].error, found[k].codebooks_sha256) == (code, errors[k], digest)
        assert (found[k].label_error or 0) == total
    assert encode_vectors(table.limit(0)).collect() == []


def test_misspelled_terms_equal_edit_distance():
    terms = ["idiot", "stupid", "scum", "größe", "mal+"]
    rng = np.random.default_rng(7)
    words = {t[:i] + c + t[j:] for t in terms[:4] for i in range(len(t) + 1) for j in (i, i + 1) for c in ("", "x", "i", "ö")}
    words |= {w[:i] + "z" + w[i:] for w in sorted(words)[::9] for i in (1, 3)} | {"mal", "malo", "malum", "xmal", "idiots", "an", ""}
    words = [str(w) for w in rng.permutation(sorted(words))]

    def distance(a, b):
        row = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]
    place, _, hit = Matcher(terms).find(" ".join(words))
    found = collections.defaultdict(set)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    for p, h in zip(place.tolist(), hit.tolist()):
        found[words[int(np.searchsorted(starts, p, "right")) - 1]].add((terms[h // 2], h % 2))
    for word in words:
        near = {(t, d) for t in terms[:4] if word and (d := distance(word, t)) <= (1 if len(t) >= 5 else 0)}
        near |= {("mal+", 0)} if word.startswith("mal") and len(word) > 3 else set()
        assert found[word] == near, word


def test_toxicity_of_made_up_texts(spark):
    # Insults stand for abuse; the other words are neutral.  All texts are made up for the test.
    rng = np.random.default_rng(11)
    neutral = "the meeting starts at noon and our report covers rivers bridges music weather food travel".split()
    rows = []
    for i in range(600):
        words = list(rng.choice(neutral, 30))
        if i % 4 == 0:
            words[rng.integers(30)] = str(rng.choice(["idiot", "moron", "worthless"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, docs.doc_id % 5 != 0)
    assert set(model["terms"]) == {"idiot", "moron", "worthless"}
    filler = " ".join(neutral)
    cases = {"plain": f"{filler} you idiot {filler}", "misspelled": f"{filler} you wortless {filler}", "none": filler,
             "quoted": f'{filler} they used the word "moron" in {filler}', "null": None, "empty": "", "long": filler * 3000 + " MORON"}
    odd = spark.createDataFrame([(k, t, 0.5) for k, t in cases.items()], "doc_id string, text string, score double")
    score = {r.doc_id: r.score for r in score_toxicity(odd, model).collect()}
    assert score["plain"] > 0.5 > max(score["quoted"], score["none"], score["null"], score["empty"])
    assert score["plain"] > score["misspelled"] > score["none"] and score["long"] > score["none"] - 1e-9
    assert all(r.score >= 0.5 for r in score_toxicity(docs.where("doc_id % 20 = 0"), model).collect())
    untaught = learn_toxicity(docs, labels.limit(0), docs.doc_id >= 0)
    assert len({round(r.score, 3) for r in score_toxicity(odd.where("doc_id in ('null', 'empty')"), untaught).collect()}) == 1
    assert list(hits_of_texts(("idiot",), [None, "", "an idiot"])) == [(2, 0, False)]
