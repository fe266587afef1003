"""Contract jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import cashflows as CF
from valora.operators import contracts as C
from valora.plans.context import fresh_store, inputs, note_rejects, quarantine
from valora.plans.ledger import DELIVERY, contract_ledger, record_files
from valora.sources.files import CONTRACT_RECORD, contract_records, numbered_records, typed_records
from valora.sources.tables import CONTRACT_LINES
from valora.store import TableStore


def ingest_contract_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Validate, quarantine and merge a batch of contract lines into ``store``
    (tables ``contract_rejects``, ``contract_quarantine``, ``contracts``,
    ``file_ledger``).  Idempotent.  Returns the keyed contract table."""
    fk = C.contract_file_keys(lines).checkpoint(eager=True)
    status = C.contract_file_status(fk).checkpoint(eager=True)
    rejected = status.where(~F.col("accepted")).select("file_name")
    quarantined = quarantine(store, "contract_quarantine", lines, rejected)
    note_rejects(store, "contract_rejects", C.contract_file_rejects(quarantined))
    store.append("contracts", C.keyed_from_file_keys(fk, status, with_source=True))
    record_files(store, contract_ledger(lines, status, by=DELIVERY))
    return store.read("contracts").select(*C.COLUMNS)


def accept_contract_records(records: DataFrame, store: TableStore) -> DataFrame:
    """Typed contract lines of the files whose every field has its column's type.

    Any other file is rejected whole: its records go as text to
    ``contract_file_quarantine``, its first fault and the number of faulty
    records to ``contract_file_faults``, and the ledger has it as not accepted."""
    records = numbered_records(records)
    typed = typed_records(records, CONTRACT_RECORD)
    faults = typed.where(F.col("fault").isNotNull()).groupBy("file_name").agg(
        F.min(F.struct("line_no", "fault")).alias("first"), F.count(F.lit(1)).alias("n_faults")).select(
        "file_name", "first.line_no", F.col("first.fault").alias("reason"), "n_faults").checkpoint(eager=True)
    rejected = faults.select("file_name")
    quarantine(store, "contract_file_quarantine", records, rejected)
    note_rejects(store, "contract_file_faults", faults)
    status = rejected.withColumn("accepted", F.lit(False))
    record_files(store, contract_ledger(records.join(rejected, "file_name", "left_semi"), status, by=DELIVERY))
    return typed.join(rejected, "file_name", "left_anti").select(*CONTRACT_LINES.names)


def load_contract_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """The records of all contract files in ``folder`` that load whole, as typed rows."""
    return accept_contract_records(contract_records(spark, folder), store).select(*C.COLUMNS)


def ingest_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every arriving contract file into a fresh keyed contract table."""
    return ingest_contract_lines(inputs(spark, base_dir).contract_lines, fresh_store(spark, "contracts"))


def _keyed(spark, base_dir):
    return C.keyed_contracts(inputs(spark, base_dir).contract_lines)


def load_contract_lines(spark, base_dir):
    """Every distinct contract line, flagged when its key has a NULL part."""
    return C.load_contract_lines(inputs(spark, base_dir).contract_lines)


def contract_file_rejects(spark, base_dir):
    """Contract files that cannot load whole, with counts and the reason."""
    return C.contract_file_rejects(inputs(spark, base_dir).contract_lines)


def contract_key_violations(spark, base_dir):
    """Per file, contract keys with a NULL part or conflicting versions."""
    return C.contract_key_violations(inputs(spark, base_dir).contract_lines)


def upsert_contracts_by_arrival_day(spark, base_dir, day=None):
    """Merge the files of arrival day ``day`` (default: the latest arrival
    day) into the keyed table of all earlier arrivals."""
    lines = inputs(spark, base_dir).contract_lines
    d = F.lit(day).cast("date") if day is not None else lines.agg(F.max(F.to_date("received_at"))).scalar()
    return C.upsert_by_arrival_day(lines, d)


def latest_contract_snapshot(spark, base_dir):
    """Keyed contracts of the greatest snapshot date."""
    return C.latest_snapshot(_keyed(spark, base_dir)).select(*C.COLUMNS)


def top_contract(spark, base_dir):
    """The contract with the highest number on the latest snapshot date."""
    return C.top_contract(_keyed(spark, base_dir)).select(*C.COLUMNS)


def contract_model_inputs(spark, base_dir):
    """Latest-snapshot contracts shaped as the cashflow model's input message."""
    return C.contract_model_inputs(C.latest_snapshot(_keyed(spark, base_dir)))


def contract_history(spark, base_dir, contract_numbers=None):
    """Every stored version of the given contracts (all contracts when None)."""
    return C.contract_history(_keyed(spark, base_dir), contract_numbers)


def contract_changes(spark, base_dir):
    """Contracts added, removed or changed between the two latest snapshots."""
    return C.contract_changes(_keyed(spark, base_dir))


def contracts_without_basis(spark, base_dir):
    """Latest-snapshot contracts with no mortality basis or with unusable fields."""
    inp = inputs(spark, base_dir)
    return CF.contracts_without_basis(C.latest_snapshot(C.keyed_contracts(inp.contract_lines)), inp.mortality_bases)


def distinct_contracts_approx(spark, base_dir):
    """Approximate distinct contracts (HyperLogLog++) and exact line counts per snapshot date."""
    return C.distinct_contracts_approx(inputs(spark, base_dir).contract_lines)


def guarantee_quantiles_approx(spark, base_dir):
    """Approximate guarantee quantiles per mortality basis in the latest snapshot."""
    return C.guarantee_quantiles_approx(C.latest_snapshot(_keyed(spark, base_dir)))
