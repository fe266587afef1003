"""Language of whole texts from a bidirectional recurrent network that labels every byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.common import schema_with
from valora.llm.recurrent import ByteLabeller, train_labeller

#: Bytes that the network reads at a time; every byte is in one window.
WINDOW = 64
#: Windows that are labelled together.
BATCH = 4096
UNDETERMINED = "und"
#: Texts are drawn by their hash modulo this prime.
LUCK = 1_000_003


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes in rows of WINDOW, filled up with blanks; each row's text and its count of own bytes."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    sizes = np.diff(ends)
    rows = -(-sizes // WINDOW)
    padded = np.full(int(rows.sum()) * WINDOW, 0x20, np.uint8)
    shift = np.cumsum(rows) * WINDOW - rows * WINDOW - (ends[:-1] - ends[0])
    padded[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    own = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(own)) - np.repeat(np.cumsum(rows) - rows, rows)
    return padded.reshape(-1, WINDOW), own, np.minimum(WINDOW, sizes[own] - place * WINDOW)


def pool_labels(model: ByteLabeller, texts: pa.Array) -> np.ndarray:
    """Mean label probabilities over all bytes of each text; zeros for empty texts."""
    total = np.zeros((len(texts), len(model.output)))
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size < 4 << 20):
            size += len(texts[last].as_buffer() or b"") if texts[last].is_valid else 0
            last += 1
        windows, own, used = text_windows(texts[first:last])
        for begin in range(0, len(windows), BATCH):
            part = slice(begin, begin + BATCH)
            inside = np.arange(WINDOW)[:, None] < used[part]
            labels = np.einsum("tcb,tb->bc", model.label(windows[part].T), inside.astype(np.float32))
            np.add.at(total, first + own[part], labels)
        first = last
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(rows: DataFrame, text: str = "text", lang: str = "lang", sample_windows: int = 8000) -> tuple[ByteLabeller | None, list[str]]:
    """Fit the network on passages of ``sample_windows`` labelled texts at most, about as many of each language.

    Returns it with the languages of its labels; no network if no text has one.
    """
    rows = rows.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    # One row per language: its texts, and how many languages there are.
    share = rows.groupBy("_lang").count().withColumn("_languages", F.count(F.lit(1)).over(Window.partitionBy()))
    luck = F.pmod(F.xxhash64("_text"), F.lit(LUCK))
    # About twice the texts wanted pass, so that few rows are sorted, however many there are.
    in_reach = F.col("_luck") * F.col("count").cast("double") * F.col("_languages") <= 2.0 * sample_windows * LUCK
    passage = F.substring("_text", 1 + F.pmod(luck, F.greatest(F.lit(1), F.length("_text") - WINDOW)).cast("int"), F.lit(WINDOW))
    sample = (rows.select("_lang", luck.alias("_luck"), passage.alias("_text")).join(share, "_lang").where(in_reach)
              .orderBy(F.col("_luck") * F.col("count"), "_lang", "_text").limit(sample_windows).toPandas())
    if sample.empty:
        return None, []
    languages = sorted(sample["_lang"].unique())
    windows, own, _ = text_windows(pa.array([t.encode()[:WINDOW].decode("utf-8", "ignore") for t in sample["_text"]]))
    labels = np.searchsorted(languages, sample["_lang"].to_numpy(str))
    return train_labeller(windows, labels[own], len(languages)), languages


def _identify(broadcast):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, languages = broadcast.value
        for batch in batches:
            shares = pool_labels(model, batch["_text"])
            best = shares.argmax(axis=1)
            columns = {n: batch[n] for n in batch.schema.names if n != "_text"}
            yield pa.RecordBatch.from_pydict(columns | {
                "lang_pred": pa.array([languages[i] for i in best], pa.string()), "score": pa.array(shares[np.arange(len(best)), best])})
    return identify


def identify_languages(docs: DataFrame, learn_from: Column, text: str = "text", lang: str = "lang", keep: tuple[str, ...] = ("doc_id",),
                       sample_windows: int = 8000) -> DataFrame:
    """Predict the language of every whole text.

    Learns from ``text`` and non-null ``lang`` of the rows where ``learn_from``
    holds; predictions see the text alone.  Returns the columns ``keep``, then
    ``lang_pred`` (a learned value, or ``und`` if the text is null or has no
    letter, or nothing could be learned) and ``score``, the mean probability of
    that language over all bytes, 0 for ``und``.  Repeated rows stay; other
    columns are ignored.
    """
    model, languages = train_language_model(docs.where(learn_from), text, lang, sample_windows)
    kept = docs.select(*keep, F.col(text).alias("_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    if model is None:
        return kept.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = kept.mapInArrow(_identify(docs.sparkSession.sparkContext.broadcast((model, languages))), schema_with(kept, "lang_pred string, score double"))
    return found.select(*keep, F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"))
