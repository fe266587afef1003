"""The versioned store: newest committed version wins, uncommitted folders are ignored."""

import os
import tempfile

from valora.store import TableStore


def test_uncommitted_version_is_ignored_and_skipped(spark):
    root = tempfile.mkdtemp(prefix="valora-store-")
    store = TableStore(spark, root)
    assert store.read("t") is None
    store.write("t", spark.range(3))
    # a write that died before committing leaves a folder without _SUCCESS
    os.makedirs(os.path.join(root, "t", "v000002"))
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.versions("t") == [1, 3]
    assert store.read("t").count() == 5
