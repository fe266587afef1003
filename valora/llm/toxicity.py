"""Toxicity of texts by terms that abusive texts use, misspelled ones included.

The lexicon is learned from labelled texts: whole words, and stems that count when
more letters follow.  It is a trie, intersected with the Levenshtein automaton of
each word of a text: a state is the set of trie nodes that the letters so far can
have reached with few edits.  States are made when a word first needs them and
then looked up, so all words of a batch take a letter at a time together.

Each hit's weight is the share of toxic texts among labelled ones with such a hit.
A quoted term, or one that the words around it speak about, weighs less than abuse.
A logistic model turns a text's greatest and summed weights into its score.

Texts are read whole.  Null and empty texts score as texts without a hit.  Without
labelled texts of both kinds the lexicon is empty and all scores are equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpointed, schema_with

#: The lexicon is learned from about this many labelled texts, spread evenly over all.
LABELLED_TEXTS = 20_000
#: Stems have this many letters.
STEMS = range(4, 9)
#: Most texts with a term are toxic, and so many of them that chance does not explain it:
#: the log-likelihood of their share over that of the general share is at least this.
LEAST_SHARE, LEAST_EVIDENCE = 0.6, 12.0
MOST_TERMS = 500
#: Words of at least so many letters may be misspelled by one edit.
LEAST_MISSPELLED = 5
#: Characters on either side of a hit that tell how it is used.
WINDOW = 60
QUOTED = 0.3
#: Words that speak about a term instead of using it.
MENTIONS = re.compile(r"\b(?:the (?:word|term|insult|slur)|called (?:him|her|them|me|us)|said|says|quoted?|wrote)\b")
QUOTES = "\"'“”„‘’«»"
#: Texts that are matched at once, in characters.
SLICE = 1 << 20


class Matcher:
    """Finds the terms of a lexicon in texts.  A term is a word, or a stem ending in ``+``."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[int, int]] = [{}]
        self.word, self.stem = [-1], [-1]
        letters = sorted({c for t in terms for c in t.rstrip("+")})
        # Class 0 ends a word, 1 is any letter that no term has.
        self.classes = np.fromiter((chr(i).isalpha() for i in range(0x10000)), np.int16, 0x10000)
        for number, letter in enumerate(letters, 2):
            self.classes[min(ord(letter), 0xFFFF)] = number
        for i, term in enumerate(terms):
            node = 0
            for c in term.rstrip("+"):
                label = int(self.classes[min(ord(c), 0xFFFF)])
                if label not in self.children[node]:
                    self.children[node][label] = len(self.children)
                    self.children.append({})
                    self.word.append(-1)
                    self.stem.append(-1)
                node = self.children[node][label]
            (self.stem if term.endswith("+") else self.word)[node] = i
        # State 0 is dead.  A row holds the next state by class, -1 if not made yet.
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.next = np.full((64, len(letters) + 2), -1, np.int32)
        self.outputs = np.full((64, 2), -1, np.int32)  # as a whole word (2 * term + misspelled), as a stem
        self._state(frozenset())
        self.start = self._state(self._skip({0: 0}))

    def _skip(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes that a left-out letter leads to."""
        for node, edits in list(reached.items()):
            if not edits:
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
        return frozenset(reached.items())

    def _state(self, reached: frozenset) -> int:
        if reached not in self.states:
            number = self.states[reached] = len(self.sets)
            self.sets.append(reached)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.outputs = np.concatenate([self.outputs, np.full_like(self.outputs, -1)])
            words = [2 * self.word[n] + e for n, e in reached if self.word[n] >= 0
                     and (not e or len(self.terms[self.word[n]]) >= LEAST_MISSPELLED)]
            exact = [w for w in words if w % 2 == 0]
            self.outputs[number, 0] = min(exact or words, default=-1)
            self.outputs[number, 1] = max((self.stem[n] for n, e in reached if not e), default=-1)
        return self.states[reached]

    def _step(self, state: int, label: int) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            if label in self.children[node]:
                child = self.children[node][label]
                reached[child] = min(edits, reached.get(child, 1))
            if not edits:
                reached.setdefault(node, 1)  # a letter too many
                for child in self.children[node].values():  # another letter
                    reached.setdefault(child, 1)
        return self._state(self._skip(reached))

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, length of the word, 2 * term + misspelled) of every hit in lower-case ``text``."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        labels = np.append(self.classes[np.minimum(points, 0xFFFF)], 0)
        starts = np.flatnonzero((labels[1:] > 0) & (labels[:-1] == 0)) + 1
        if labels[0]:
            starts = np.append(0, starts)
        at, states, first = starts, np.full(len(starts), self.start), starts
        hits = []
        while len(at):
            following = labels[at]
            over = following == 0
            ended = self.outputs[states[over], 0]
            hits.append((first[over][ended >= 0], at[over][ended >= 0], ended[ended >= 0]))
            at, states, first, following = at[~over], states[~over], first[~over], following[~over]
            stems = self.outputs[states, 1]
            hits.append((first[stems >= 0], at[stems >= 0], 2 * stems[stems >= 0]))
            new = self.next[states, following]
            if (new < 0).any():
                for state, label in {*zip(states[new < 0].tolist(), following[new < 0].tolist())}:
                    target = self._step(state, label)
                    self.next[state, label] = target
                new = self.next[states, following]
            alive = new > 0
            at, states, first = at[alive] + 1, new[alive], first[alive]
        place, end, term = (np.concatenate(column) for column in zip(*hits)) if hits else (starts,) * 3
        return place, end - place, term


matcher = cache(lambda terms: Matcher(list(terms)))


def is_quoted(text: str, place: int, length: int) -> bool:
    """Whether the words around a hit quote it or speak about it."""
    before, after = text[max(0, place - WINDOW):place], text[place + length:place + length + WINDOW]
    opened, closed = before.rstrip(" ")[-1:], after.lstrip(" .,!?")[:1]
    in_quotes = bool(opened and closed) and opened in QUOTES and closed in QUOTES
    return in_quotes or bool(MENTIONS.search(before))


def hits_of_texts(terms: tuple[str, ...], texts: list[str | None]) -> Iterator[tuple[int, int, bool]]:
    """(number of the text, 2 * term + misspelled, quoted) of every hit."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size < SLICE):
            size += len(texts[last] or "")
            last += 1
        lower = [(t or "").lower() for t in texts[first:last]]
        joined = "\n".join(lower)
        ends = np.cumsum([len(t) + 1 for t in lower])
        place, length, term = matcher(terms).find(joined)
        for p, n, t, row in zip(place.tolist(), length.tolist(), term.tolist(), np.searchsorted(ends, place, "right").tolist()):
            begin = int(ends[row]) - len(lower[row]) - 1
            yield first + row, t, is_quoted(lower[row], p - begin, n)
        first = last


def learn_terms(texts: DataFrame) -> tuple[str, ...]:
    """Words and stems of ``text`` that mostly toxic texts have.  ``texts`` has ``text`` and ``toxic`` (0 or 1)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,30})")))

    def stems(n: int) -> Column:
        return F.transform(F.filter("_words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("+")))

    terms = texts.withColumn("_words", words).select("toxic", F.explode(F.array_distinct(F.concat("_words", *map(stems, STEMS)))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("n"), F.count(F.lit(1)).alias("of"))
    usual = texts.agg(F.mean("toxic")).first()[0] or 0.0
    if not 0 < usual < 1:
        return ()
    part, rest = F.col("n") / F.col("of"), F.col("of") - F.col("n")
    evidence = F.col("n") * F.ln(part / usual) + F.when(rest > 0, rest * F.ln((1 - part) / (1 - usual))).otherwise(0.0)
    strong = counts.where((part >= LEAST_SHARE) & (evidence >= LEAST_EVIDENCE))
    found = strong.orderBy(F.desc("n"), "of", "term").limit(8 * MOST_TERMS).collect()
    share = {r.term: r.n / (r.of + 1) for r in found}
    for r in found:  # a stem that is hardly more than one word gives way to the word
        if not r.term.endswith("+"):
            for n in STEMS:
                stem = r.term[:n] + "+"
                if n < len(r.term) and share.get(stem, 0) and r.n >= 0.95 * next(x.n for x in found if x.term == stem):
                    del share[stem]
    chosen = []
    for term in share:  # else it speaks for its longer stems and words, unless they tell more
        shorter = [share.get(term[:n] + "+", 0) for n in STEMS if n < len(term.rstrip("+"))]
        if max(shorter, default=0) < 0.95 * share[term]:
            chosen.append(term)
    return tuple(chosen[:MOST_TERMS])


def learn_toxicity(docs: DataFrame, labels: DataFrame, learned: Column, toxic: str = "toxic") -> dict:
    """The lexicon and the probability that a text with a hit is toxic, from texts where ``learned`` holds."""
    known = labels.where(F.col(toxic).isNotNull()).groupBy("doc_id").agg(F.max(toxic).cast("int").alias("toxic"))
    texts = docs.where(learned & F.col("text").isNotNull()).select("doc_id", "text").join(known, "doc_id")
    share = LABELLED_TEXTS / max(1, known.count())
    texts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = checkpointed(texts.select("text", "toxic"))
    terms = learn_terms(texts)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_rows = batch["toxic"].to_pylist()
            found = {(row, hit) for row, hit, _ in hits_of_texts(terms, batch["text"].to_pylist())}
            yield pa.RecordBatch.from_arrays([pa.array([hit for _, hit in found], pa.int32()),
                                              pa.array([toxic_rows[row] for row, _ in found], pa.int32())], names=["hit", "toxic"])

    counts = texts.mapInArrow(hits, "hit int, toxic int").groupBy("hit").agg(F.sum("toxic").alias("n"), F.count(F.lit(1)).alias("of"))
    found = {r.hit: (r.n, r.of) for r in counts.collect()}
    # Exact and misspelled hits: a term with few texts leans on all terms of its kind.
    usual = [(sum(n for h, (n, _) in found.items() if h % 2 == k) + 0.5) / (sum(of for h, (_, of) in found.items() if h % 2 == k) + 1) for k in (0, 1)]
    weights = {h: (n + 2 * usual[h % 2]) / (of + 2) for h, (n, of) in found.items()}
    model = {"terms": terms, "weights": weights, "usual": usual}

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(model, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch["toxic"]], names=["x", "toxic"])

    sample = texts.mapInArrow(observed, "x array<double>, toxic int").toPandas()
    x, y = np.array(sample.x.tolist()).reshape(-1, 7), sample.toxic.to_numpy(float)
    return model | {"coefficients": fit_logistic(x, y)}


def features(model: dict, texts: list[str | None]) -> np.ndarray:
    """Seven numbers a text: greatest and summed weight of its exact words, stems and
    misspelled words, and its length.  All sums and lengths are taken as logarithms."""
    found = np.zeros((len(texts), 7))
    for row, hit, quoted in hits_of_texts(model["terms"], texts):
        kind = 2 if hit % 2 else int(model["terms"][hit // 2].endswith("+"))
        weight = model["weights"].get(hit, model["usual"][hit % 2]) * (QUOTED if quoted else 1.0)
        found[row, kind] = max(found[row, kind], weight)
        found[row, 3 + kind] += weight
    found[:, 6] = [len(t or "") / 1000 for t in texts]
    found[:, 3:] = np.log1p(found[:, 3:])
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Coefficients of a logistic model, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ beta)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - penalty * beta), -4, 4)
    return beta


def score_toxicity(docs: DataFrame, model: dict, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score``, the probability that the text is toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(model, batch["_text"].to_pylist())
            scores = 1 / (1 + np.exp(-(x @ model["coefficients"][:-1] + model["coefficients"][-1])))
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores)], names=[*kept, "score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    return rows.mapInArrow(run, schema_with(rows, "score double"))
