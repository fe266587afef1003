"""Corpus queries: each applies one operator to its whole table, given as ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import id_remainder
from valora.llm.decontamination import find_benchmark_passages, hit_words
from valora.llm.extraction import extract_pages
from valora.llm.language_id import identify_languages
from valora.llm.packing import pack_documents
from valora.llm.phrases import find_phrases
from valora.llm.quality import learn_quality, score_quality
from valora.llm.search import top_inner_products
from valora.llm.sharding import shard_by_bytes
from valora.llm.similarity import link_similar_texts
from valora.llm.toxicity import learn_toxicity, score_toxicity
from valora.llm.training_order import training_order
from valora.llm.vector_codes import encode_vectors
from valora.session import ship_package

GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5
#: Later documents come as new shards, so the shard count is one of the run's settings.
SHARDS = 8


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out(modulus: int) -> Column:
    """Rows that nothing is learned from."""
    return id_remainder("doc_id", modulus) == 2


def main_text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page, for corpora built from crawls."""
    return extract_pages(read_table(spark, base_dir, "pages"))


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in shards of near-equal bytes, so that readers finish together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("_text"))
    placed = shard_by_bytes(docs, F.col("size"), F.col("_text"), F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_quality(docs, read_table(spark, base_dir, "labels"), ~held_out(4))
    scores = score_quality(docs.withColumn("held_out", held_out(4)), model, keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles with a neighbour."""
    return link_similar_texts(read_table(spark, base_dir, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return (found.withColumn("n_hit", hit_words("spans"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that name theirs."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out(4))
    return identify_languages(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"))


def shuffled_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' token ids written in training order, and where each sequence lies."""
    return training_order(read_table(spark, base_dir, "documents")).drop("ids")


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector in eight bytes, for search in memory; labels whose vectors lose much stand out."""
    return encode_vectors(read_table(spark, base_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being abusive, learned from the labelled ones."""
    learned = id_remainder("doc_id", 5) != 0
    docs = read_table(spark, base_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, base_dir, "labels"), learned)
    scores = score_toxicity(docs.withColumn("held_out", ~learned), model, keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language, as candidates for a phrase vocabulary."""
    return find_phrases(read_table(spark, base_dir, "documents"))
