"""Shared plumbing for query functions: inputs, a fresh store per run and
the run date."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.session import checkpoint_root
from valora.sources.tables import Inputs
from valora.store import TableStore


def inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


def fresh_store(spark: SparkSession, job: str) -> TableStore:
    """A new, empty store for one run of ``job`` under the shared checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/valora/{job}-{uuid.uuid4().hex[:12]}")


def quarantine(store: TableStore, table: str, lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keep the lines of rejected files, each line once however often its file is loaded.

    A file may arrive in parts; its earlier lines stay.  Returns all stored
    lines of the rejected files."""
    fresh = lines.join(rejected, "file_name", "left_semi")
    old = store.read(table)
    if old is not None:
        fresh = fresh.join(old.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    store.append(table, fresh)
    return store.read(table).join(rejected, "file_name", "left_semi")


def note_rejects(store: TableStore, table: str, rejects: DataFrame) -> None:
    """Write why files were rejected; a file whose further lines arrived takes its new reason."""
    old = store.read(table)
    if old is not None:
        rejects = rejects.checkpoint(eager=True)
        rejects = old.join(rejects, "file_name", "left_anti").unionByName(rejects)
    store.write(table, rejects)


def data_run_date(lines: DataFrame) -> Column:
    """The run date implied by a job's lines: the day of the latest arrival.

    Jobs never read the clock, so that a rerun over the same data writes the
    same rows."""
    return lines.agg(F.to_date(F.max("received_at"))).scalar()
