"""The corpus pipeline on a small corpus with odd columns, and its steadiness when executors come and go."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_similar_texts_keep_the_same_rows_however_files_are_split(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").withColumn("_row", F.lit(1)).withColumn("_number", F.lit("x"))
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = []
    for size in (before, "20000b"):
        read = spark.read.parquet(str(tmp_path / "docs"))
        plan = corpus_pipeline.keep_one_of_similar(spark, read, "")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)  # as if executors came or went before the result is read
        kept.append(sorted(r.doc_id for r in plan.collect()))
        assert plan.columns == docs.columns
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept[0] == kept[1] and 0 < len(kept[0]) < docs.count()
    assert len(corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(docs.toPandas()), "").collect()) == len(kept[0])
