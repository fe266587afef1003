"""Swap-quote jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import quote_history as H
from valora.operators import quotes as Q
from valora.plans.context import fresh_store, inputs, note_rejects, quarantine
from valora.plans.ledger import DELIVERY, quote_ledger, record_files
from valora.store import TableStore


def ingest_quote_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Validate, quarantine and merge a batch of quote lines into ``store``.

    Writes ``quote_rejects`` (rejected files with reasons), ``quote_quarantine``
    (their lines), ``quotes`` (the keyed table with each key's source file)
    and ``file_ledger``.  The merge is last-wins and idempotent, so loading
    the same files again changes nothing.  Returns the keyed table."""
    parsed = Q.parse_quote_lines(lines)
    status = Q.quote_file_status(Q.quote_file_keys(parsed)).checkpoint(eager=True)
    rejected = Q.rejected_files(status)
    # Quarantine the rejected files' lines first; their reasons come from that
    # (small) copy instead of another pass over the whole batch.
    quarantined = quarantine(store, "quote_quarantine", lines, rejected)
    note_rejects(store, "quote_rejects", Q.quote_file_rejects(quarantined))
    batch = Q.keyed_from_accepted(parsed, rejected, with_source=True)
    store.append("quotes", batch.select(*Q.KEYED_COLUMNS, "source_file"))
    record_files(store, quote_ledger(lines, status, by=DELIVERY))
    return store.read("quotes").select(*Q.KEYED_COLUMNS)


def ingest_swap_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every arriving quote file into a fresh keyed quote table."""
    return ingest_quote_lines(inputs(spark, base_dir).quote_lines, fresh_store(spark, "quotes"))


def keyed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed quote table built from all quote lines (no store writes)."""
    return Q.keyed_quotes(inputs(spark, base_dir).quote_lines)


def load_quote_lines(spark, base_dir):
    """Every distinct quote line with its parsed curve id, tenor, value and bad flag."""
    return Q.load_quote_lines(inputs(spark, base_dir).quote_lines)


def quote_file_rejects(spark, base_dir):
    """Quote files that cannot load whole: distinct bad lines, conflicting keys and the reason."""
    return Q.quote_file_rejects(inputs(spark, base_dir).quote_lines)


def quote_key_violations(spark, base_dir):
    """Per file, parsed keys with a NULL part or more than one value."""
    return Q.quote_key_violations(inputs(spark, base_dir).quote_lines)


def normalize_quotes(spark, base_dir, file_name: str | None = None):
    """Quote rows of one staged file; every file when ``file_name`` is None."""
    return Q.normalize_quotes(inputs(spark, base_dir).quote_lines, file_name)


def parse_tickers(spark, base_dir):
    """Curve id and tenor of every distinct identifier text."""
    return Q.parse_tickers(inputs(spark, base_dir).quote_lines)


def distinct_quote_lines(spark, base_dir):
    """Quote lines with whole-line copies removed."""
    return Q.distinct_quote_lines(inputs(spark, base_dir).quote_lines)


def late_quote_lines(spark, base_dir, days: int = 7):
    """Lines that arrived more than ``days`` after their value date, for backfill handling."""
    return Q.late_quote_lines(inputs(spark, base_dir).quote_lines, days)


def upsert_quotes_by_arrival_day(spark, base_dir, day=None):
    """Merge the files of arrival day ``day`` (default: the latest arrival
    day) into the keyed table of all earlier arrivals."""
    lines = inputs(spark, base_dir).quote_lines
    d = F.lit(day).cast("date") if day is not None else lines.agg(F.max(Q.arrival_day())).scalar()
    return Q.upsert_by_arrival_day(lines, d)


def quote_revisions(spark, base_dir):
    """Keys whose value changed across accepted files, with the first and last value."""
    return Q.quote_revisions(inputs(spark, base_dir).quote_lines)


def quote_tenor_coverage(spark, base_dir):
    """Per quoted curve and date, the liquid tenors present and those missing."""
    inp = inputs(spark, base_dir)
    return Q.quote_tenor_coverage(Q.keyed_quotes(inp.quote_lines), inp.curve_settings)


def quote_daily_counts(spark, base_dir):
    """Files, lines, bad lines and distinct good keys per arrival day, for feed monitoring."""
    return Q.quote_daily_counts(inputs(spark, base_dir).quote_lines)


def latest_quote_per_tenor(spark, base_dir):
    """The most recent keyed value per curve id and tenor."""
    return Q.latest_quote_per_tenor(Q.keyed_quotes(inputs(spark, base_dir).quote_lines))


def load_quote_versions(lines: DataFrame, store: TableStore) -> DataFrame:
    """Add what newly arrived files say to ``quote_arrivals`` and return all versions of every quote.

    A quote file arrives whole.  Files already stored are passed over, so loading
    them again writes nothing, and a load never touches stored files."""
    arrivals = H.accepted_arrivals(lines)
    stored = store.read("quote_arrivals")
    if stored is not None:
        arrivals = arrivals.join(stored.select("file_name").distinct(), "file_name", "left_anti").select(*stored.columns)
        arrivals = arrivals.checkpoint(eager=True)
    if stored is None or not arrivals.isEmpty():
        store.append("quote_arrivals", arrivals)
    return H.quote_versions(store.read("quote_arrivals"))


def keep_quote_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that every quote has had, with the time in which it was valid."""
    return load_quote_versions(inputs(spark, base_dir).quote_lines, fresh_store(spark, "quote-versions"))


def screen_quote_moves(spark: SparkSession, base_dir: str, times: float = 5) -> DataFrame:
    """Quotes that moved out of line with the rest of their curve, to be looked at before a curve is fitted."""
    return H.unusual_moves(Q.keyed_quotes(inputs(spark, base_dir).quote_lines), times)
