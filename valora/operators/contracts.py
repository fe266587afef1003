"""Contract-snapshot operators: validate files, build the keyed contract
table and the reports on it.

Key is ``(contract_no, value_date)``.  A file is rejected whole when a line
has a NULL key part or two lines share a key but differ in another column.
Across accepted files the file with the latest arrival (ties: greater file
name) wins per key, and all its columns replace the old ones, NULLs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.dates import iso_date
from valora.operators.common import last_wins, upsert

KEY = ["contract_no", "value_date"]
ATTRS = ["birth_date", "sex", "vesting_age", "guarantee", "pay_period", "table_code"]
COLUMNS = KEY + ATTRS


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).  Rows equal in those two columns are
    whole copies, so a plain distinct (a hash aggregate) removes them."""
    return lines.distinct()


def _null_key():
    return F.col("contract_no").isNull() | F.col("value_date").isNull()


def contract_file_keys(lines: DataFrame) -> DataFrame:
    """One row per file and key with the least and greatest version of the
    other columns; equal when every line of the key agrees."""
    version = F.struct(*ATTRS)
    return lines.groupBy("file_name", *KEY).agg(
        F.min(version).alias("v_min"), F.max(version).alias("v_max"),
        F.max("received_at").alias("received_at"))


def contract_file_status(file_keys: DataFrame) -> DataFrame:
    conflict = ~F.col("v_min").eqNullSafe(F.col("v_max"))
    return file_keys.groupBy("file_name").agg(
        F.bool_or(_null_key()).alias("has_null_key"),
        F.bool_or(conflict).alias("has_conflict"),
        F.max("received_at").alias("received_at"),
    ).withColumn("accepted", ~F.col("has_null_key") & ~F.col("has_conflict"))


def keyed_from_file_keys(file_keys: DataFrame, status: DataFrame, with_source: bool = False) -> DataFrame:
    accepted = status.where("accepted").select("file_name")
    rows = file_keys.join(accepted, "file_name", "left_semi")
    win = last_wins(rows, KEY, ["received_at", "file_name"], ["v_min"])
    cols = [F.col(c) for c in KEY] + [F.col(f"v_min.{c}").alias(c) for c in ATTRS]
    if with_source:
        cols += [F.col("received_at").alias("last_updated"), F.col("file_name").alias("source_file")]
    return win.select(*cols)


def keyed_contracts(lines: DataFrame, with_source: bool = False) -> DataFrame:
    fk = contract_file_keys(lines)
    return keyed_from_file_keys(fk, contract_file_status(fk), with_source)


def merge_keyed_contracts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Order-independent, idempotent last-wins merge of two keyed tables that
    carry ``last_updated`` and ``source_file``; only the batch's keys are re-ranked."""
    cols = COLUMNS + ["last_updated", "source_file"]
    touched = batch.select(*KEY).distinct()
    untouched = target.select(*cols).join(touched, KEY, "left_anti")
    contested = target.select(*cols).join(touched, KEY, "left_semi").unionByName(batch.select(*cols))
    return untouched.unionByName(last_wins(contested, KEY, ["last_updated", "source_file"], ATTRS).select(*cols))


def first_and_final_versions(lines: DataFrame) -> DataFrame:
    """Per key the version that arrived first in an accepted file and the one that
    arrived last (ties: smaller and greater file name), as structs of the other columns."""
    accepted = contract_file_status(contract_file_keys(lines)).where("accepted").select("file_name")
    version = F.struct("received_at", "file_name", F.struct(*ATTRS).alias("v"))
    return lines.join(accepted, "file_name", "left_semi").groupBy(*KEY).agg(
        F.min(version).alias("first"), F.max(version).alias("final")).select(
        *KEY, F.col("first.v").alias("first"), F.col("final.v").alias("final"))


def contract_file_rejects(lines: DataFrame) -> DataFrame:
    n_null = (lines.where(_null_key()).select("file_name", "line_no").distinct()
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_null_key")))
    fk = contract_file_keys(lines)
    n_conf = (fk.where(~_null_key() & ~F.col("v_min").eqNullSafe(F.col("v_max")))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_conflict")))
    out = n_null.join(n_conf, "file_name", "full").select(
        "file_name",
        F.coalesce("n_null_key", F.lit(0)).cast("bigint").alias("n_null_key"),
        F.coalesce("n_conflict", F.lit(0)).cast("bigint").alias("n_conflict"))
    return out.withColumn("reason", F.when(F.col("n_null_key") > 0, "null_key").otherwise("conflict"))


def contract_key_violations(lines: DataFrame) -> DataFrame:
    agg = distinct_lines(lines).groupBy("file_name", *KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct(*ATTRS)).alias("n_versions"))
    return agg.where(_null_key() | (F.col("n_versions") > 1)).select(
        "file_name", *KEY, F.col("n_lines").cast("bigint"), F.col("n_versions").cast("bigint"))


def load_contract_lines(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).select("file_name", "line_no", *COLUMNS, _null_key().alias("null_key"))


def upsert_by_arrival_day(lines: DataFrame, day) -> DataFrame:
    arrival = F.to_date("received_at")
    target = keyed_contracts(lines.where(arrival < day))
    batch = keyed_contracts(lines.where(arrival == day))
    return upsert(target, batch, KEY)


def latest_snapshot(keyed: DataFrame) -> DataFrame:
    """Contracts of the greatest value_date (a scalar subquery, no collect)."""
    latest = keyed.agg(F.max("value_date")).scalar()
    return keyed.where(F.col("value_date") == latest)


def snapshot_at(keyed: DataFrame, day) -> DataFrame:
    return keyed.where(F.col("value_date") == day)


def top_contract(keyed: DataFrame) -> DataFrame:
    return latest_snapshot(keyed).orderBy(F.col("contract_no").desc()).limit(1)


def contract_model_inputs(latest: DataFrame) -> DataFrame:
    """Contracts shaped as the cashflow model's input message."""
    return latest.select(
        F.col("contract_no").alias("contractNo"),
        iso_date(F.col("value_date")).alias("valueDate"),
        iso_date(F.col("birth_date")).alias("birthDate"),
        F.col("sex"),
        F.col("vesting_age").cast("int").alias("z"),
        F.col("guarantee").cast("double").alias("guarantee"),
        F.col("pay_period").alias("payPeriod"),
        F.col("table_code").alias("table"))


def contract_changes(keyed: DataFrame) -> DataFrame:
    """Contracts added, removed or changed between the two latest snapshots."""
    d2 = keyed.agg(F.max("value_date")).scalar()
    d1 = keyed.where(F.col("value_date") < d2).agg(F.max("value_date")).scalar()
    old = keyed.where(F.col("value_date") == d1).select("contract_no", F.struct(*ATTRS).alias("o"))
    new = keyed.where(F.col("value_date") == d2).select("contract_no", F.struct(*ATTRS).alias("n"))
    j = old.join(new, "contract_no", "full")
    change = (F.when(F.col("o").isNull(), "added")
              .when(F.col("n").isNull(), "removed")
              .when(~F.col("o").eqNullSafe(F.col("n")), "changed"))
    return j.select("contract_no", change.alias("change")).where(F.col("change").isNotNull())


def contract_history(keyed: DataFrame, contract_numbers: list[int] | None = None) -> DataFrame:
    if contract_numbers is None:
        return keyed.select(*COLUMNS)
    return keyed.where(F.col("contract_no").isin(list(contract_numbers))).select(*COLUMNS)


def distinct_contracts_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct contracts per snapshot date (HyperLogLog++)."""
    return lines.where(F.col("value_date").isNotNull()).groupBy("value_date").agg(
        F.approx_count_distinct("contract_no", rsd).cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def guarantee_quantiles_approx(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("guarantee").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return latest.where(F.col("guarantee").isNotNull()).groupBy("table_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "table_code", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))
