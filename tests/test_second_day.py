"""Different jobs on one store, day after day."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from valora.plans import  quotes
from valora.plans.context import fresh_store, inputs


def test_quarantine_keeps_every_rejected_file_once(spark):
    lines = inputs(spark, data_dir("odd")).quote_lines
    store = fresh_store(spark, "test-quarantine")
    half = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    for batch in (lines.where(half), lines.where(~half), lines.where(half)):
        quotes.ingest_quote_lines(batch, store)
    rejected = store.read("quote_rejects").select("file_name")
    expected = lines.join(rejected, "file_name", "left_semi").groupBy("file_name").count()
    kept = store.read("quote_quarantine").groupBy("file_name").count()
    assert rejected.count() > 1
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, expected.collect()))
