"""Quality of whole texts by how well they compress with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.common import schema_with

#: Texts are compressed in blocks of so many bytes, so that the dictionary counts in long texts too.
BLOCK = 1024
DICTIONARY_BYTES = 1 << 18
LEVEL = 3
#: Bytes of average good text that every text is taken to hold besides its own; short texts say little.
PRIOR_BYTES = 150


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def _dictionary(texts: list[bytes]) -> bytes:
    samples = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """Two dictionaries and the curve from their size difference to a probability."""

    good: bytes
    bad: bytes
    prior: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return out

    def differences(self, texts: list[bytes], compressors: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that the good dictionary saves over the bad one, and the text's bytes."""
        good, bad = compressors or self.compressors()
        saved = [sum(len(bad.compress(b)) - len(good.compress(b)) for b in _blocks(t)) for t in texts]
        return np.array(saved, float), np.array([len(t) for t in texts], float)

    def score(self, texts: list[bytes], compressors: list | None = None) -> np.ndarray:
        """Probability that each text is good."""
        saved, size = self.differences(texts, compressors)
        x = (saved + self.prior * PRIOR_BYTES) / (size + PRIOR_BYTES)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -30, 30)))


def fit_quality(texts: list[bytes], good: np.ndarray) -> QualityModel:
    """Dictionaries from every other text of each class, the curve (Platt scaling) from the rest."""
    if not len(texts) or good.all() or not good.any():  # one class only: its share, smoothed
        share = (good.sum() + 1) / (len(texts) + 2)
        return QualityModel(b"", b"", intercept=float(np.log(share / (1 - share))))
    turn = np.where(good, np.cumsum(good), np.cumsum(~good)) % 2 == 1
    model = QualityModel(*(_dictionary([t for t, use in zip(texts, turn & side) if use]) for side in (good, ~good)))
    rest = ~turn if (~turn & good).any() and (~turn & ~good).any() else np.ones(len(texts), bool)
    saved, size = model.differences([t for t, use in zip(texts, rest) if use])
    y = good[rest].astype(float)
    model.prior = float(saved[y == 1].sum() / max(1.0, size[y == 1].sum()))
    x = (saved + model.prior * PRIOR_BYTES) / (size + PRIOR_BYTES)
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    centre, spread = x.mean(), x.std() or 1.0
    design, w = np.stack([(x - centre) / spread, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton's method with a slight pull to 0
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (p - target) + 1e-3 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.intercept = float(w[0] / spread), float(w[1] - w[0] * centre / spread)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_rows: int = 8000, sample_chars: int = 8192) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts, a passage of up to ``sample_chars`` characters from anywhere in each.

    An id counts once, however often it is labelled or occurs; it is bad if any label says so.
    """
    picked = (labels.where(learn_from & F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).alias("_good")).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    luck = F.xxhash64(text)
    start = F.pmod(luck, F.greatest(F.length(text) - sample_chars, F.lit(0)) + 1).cast("int") + 1
    sample = (docs.where(F.length(text) > 0)
              .select(F.col(doc_id).alias("_id"), F.struct(luck.alias("luck"), F.substring(text, start, F.lit(sample_chars)).alias("text")).alias("_passage"))
              .join(F.broadcast(picked), "_id").groupBy("_id", "_good").agg(F.min("_passage")["text"].alias("_text")).orderBy("_id").toPandas())
    return fit_quality([t.encode() for t in sample["_text"]], sample["_good"].to_numpy(int) == 1)


def _score(broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        compressors = model.compressors()
        for batch in batches:
            columns = {n: batch[n] for n in batch.schema.names if n != "_text"}
            scores = np.concatenate([np.empty(0), *(
                model.score([t or b"" for t in batch["_text"][i:i + 200].cast(pa.binary()).to_pylist()], compressors)
                for i in range(0, batch.num_rows, 200))])
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores)})
    return score


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``: the probability that a whole text is good.

    Null and empty texts get the score of a text about which nothing is known.
    Repeated rows stay; other columns are ignored.
    """
    kept = docs.select(*keep, F.col(text).alias("_text"))
    return kept.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema_with(kept, "score double"))
