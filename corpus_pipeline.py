"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the one before kept.  Stages take (spark, docs,
base_dir) and return a DataFrame; all but the last keep the columns of ``docs``,
whatever they are, and drop whole rows only.  Null and empty texts fall to the
language stage at the latest; repeated rows count as copies of each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import checkpointed
from valora.llm.decontamination import find_benchmark_passages
from valora.llm.language_id import UNDETERMINED, identify_languages
from valora.llm.packing import pack_documents
from valora.llm.quality import learn_quality, score_quality
from valora.llm.queries import held_out, read_table
from valora.llm.similarity import link_similar_texts
from valora.session import checkpoint_root

#: Texts that are rather bad than good go.
LEAST_QUALITY = 0.5
#: Texts whose bytes agree less than this on a language are in none of the learned ones.
LEAST_AGREEMENT = 0.35


def _whole(docs: DataFrame, *more: Column) -> DataFrame:
    """Each document as one value beside its text, so that no column of it can clash with a result."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document"), F.col("text"), *more)


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not call bad."""
    model = learn_quality(docs, read_table(spark, base_dir, "labels"), ~held_out(4))
    scored = score_quality(_whole(docs), model, keep=("_document",))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("_document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names."""
    found = identify_languages(_whole(docs), F.lit(True), lang="_document.lang", keep=("_document",))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_AGREEMENT)).select("_document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that similar texts link; texts are similar if they share 80 % of their five-word shingles.

    Rows are told apart by their place in the files that ``docs`` is read from, which
    stays the same however the files are split; other rows are written down first.
    """
    if docs.inputFiles():
        numbered = _whole(docs, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    else:
        numbered = checkpointed(_whole(docs, F.monotonically_increasing_id().alias("_row")))
    links = link_similar_texts(numbered, doc_id="_row")
    copies = links.where(F.col("_row") != F.col("component_id")).select("_row")
    return numbered.join(copies, "_row", "left_anti").select("_document.*")


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    found = find_benchmark_passages(_whole(docs), read_table(spark, base_dir, "benchmark"), doc_id="_document")
    return found.where(F.size("spans") == 0).select("_document.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("similar texts", keep_one_of_similar),
    ("benchmarks", keep_clear_of_benchmarks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
