"""Swap-quote operators: parse lines, validate files, build the keyed quote
table and the reports around it.

The quote table is keyed on ``(value_date, swap_id, tenor)``.  A file loads
whole or not at all: it is rejected when it holds a bad line or two lines
with one key and different values.  Across accepted files the file with the
latest arrival (ties: greater file name) wins per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.quotes import curve_id, parsed_quote_columns, tenor
from valora.operators.common import broadcast_if_small, last_wins, spread, upsert

QUOTE_KEY = ["value_date", "curve_id", "tenor"]
KEYED_COLUMNS = ["value_date", "swap_id", "tenor", "settlement_freq", "value", "last_updated"]
# Liquid tenors of curve ids without a settings row.
DEFAULT_TENORS = [2, 3, 5, 10]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).  Rows equal in those two columns are
    whole copies, so a plain distinct (a hash aggregate) removes them."""
    return lines.distinct()


def distinct_quote_lines(lines: DataFrame) -> DataFrame:
    """``distinct_lines`` for quotes: few are copies, so a date's lines of a file are brought together first."""
    return distinct_lines(spread(lines, "file_name", "value_date"))


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Quote lines with curve_id, tenor, value (decimal) and the ``bad`` flag."""
    return lines.select("file_name", "line_no", "value_date", "identifier", "px_last", "received_at",
                        *parsed_quote_columns(lines))


def quote_file_keys(parsed: DataFrame, together: tuple[str, ...] = ("file_name", "value_date", "curve_id")) -> DataFrame:
    """One row per file and parsed key: whether a line is bad, the least and
    greatest value and the file's arrival.  Lines equal in ``together`` stay
    together for what follows."""
    return spread(parsed, *together).groupBy("file_name", *QUOTE_KEY).agg(
        F.bool_or("bad").alias("any_bad"),
        F.min("value").alias("v_min"),
        F.max("value").alias("v_max"),
        F.max("received_at").alias("received_at"))


def quote_file_status(file_keys: DataFrame) -> DataFrame:
    """One row per file: ``accepted`` unless it has a bad line or a conflicting key."""
    conflict = F.coalesce(F.col("v_min") != F.col("v_max"), F.lit(False))
    return file_keys.groupBy("file_name").agg(
        F.bool_or("any_bad").alias("has_bad"),
        F.bool_or(conflict).alias("has_conflict"),
        F.max("received_at").alias("received_at"),
    ).withColumn("accepted", ~F.col("has_bad") & ~F.col("has_conflict"))


def rejected_files(status: DataFrame) -> DataFrame:
    """The few files that cannot load, computed once."""
    return broadcast_if_small(status.where(~F.col("accepted")).select("file_name").checkpoint(eager=True), limit=1_000_000)


def accepted_file_keys(parsed: DataFrame) -> DataFrame:
    """``quote_file_keys`` of the accepted files; all files' values of a curve and date are together."""
    rejected = rejected_files(quote_file_status(quote_file_keys(parsed)))
    return quote_file_keys(parsed.join(rejected, "file_name", "left_anti"), ("value_date", "curve_id"))


def keyed_from_accepted(parsed: DataFrame, rejected: DataFrame, with_source: bool = False) -> DataFrame:
    """Last-wins keyed quotes from the parsed lines of all files but the rejected ones.

    The quotes of a curve and date stay together, also for what follows."""
    rows = parsed.select("file_name", *QUOTE_KEY, "value", "received_at").join(rejected, "file_name", "left_anti")
    win = last_wins(spread(rows, "value_date", "curve_id"), QUOTE_KEY, ["received_at", "file_name"], ["value"])
    cols = [F.col("value_date"), F.col("curve_id").alias("swap_id"), F.col("tenor"),
            F.lit(1).alias("settlement_freq"), F.col("value"), F.col("received_at").alias("last_updated")]
    if with_source:
        cols.append(F.col("file_name").alias("source_file"))
    return win.select(*cols)


def keyed_quotes(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """The keyed quote table built from raw quote lines."""
    parsed = parse_quote_lines(lines)
    return keyed_from_accepted(parsed, rejected_files(quote_file_status(quote_file_keys(parsed))), with_source)


def merge_keyed_quotes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two keyed quote tables (with ``source_file``) by the last-wins rule.

    Order-independent and idempotent, so replayed or reordered batches give
    the same table.  Only keys present in the batch are re-ranked; the rest of
    the target passes through an anti join, which the planner can run as a
    broadcast of the batch keys when the batch is small."""
    keys = ["value_date", "swap_id", "tenor"]
    cols = KEYED_COLUMNS + ["source_file"]
    touched = batch.select(*keys).distinct()
    untouched = target.select(*cols).join(touched, keys, "left_anti")
    contested = target.select(*cols).join(touched, keys, "left_semi").unionByName(batch.select(*cols))
    win = last_wins(contested, keys, ["last_updated", "source_file"], ["settlement_freq", "value"])
    return untouched.unionByName(win.select(*cols))


def quote_file_rejects(lines: DataFrame) -> DataFrame:
    """Files that cannot load whole: distinct bad lines, conflicting keys, reason."""
    parsed = parse_quote_lines(lines)
    n_bad = (parsed.where("bad").select("file_name", "line_no").distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_bad")))
    fk = quote_file_keys(parsed)
    key_ok = F.col("value_date").isNotNull() & F.col("curve_id").isNotNull() & F.col("tenor").isNotNull()
    n_conf = (fk.where(key_ok & (F.col("v_min") != F.col("v_max")))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_conflict")))
    out = n_bad.join(n_conf, "file_name", "full").select(
        "file_name",
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.coalesce("n_conflict", F.lit(0)).cast("bigint").alias("n_conflict"))
    return out.withColumn("reason", F.when(F.col("n_bad") > 0, "bad_line").otherwise("conflict"))


def quote_key_violations(lines: DataFrame) -> DataFrame:
    """Per file and parsed key: keys with a NULL part or more than one value
    (a NULL value counts as a value)."""
    parsed = distinct_lines(spread(parse_quote_lines(lines), "file_name", "value_date", "curve_id"))
    agg = parsed.groupBy("file_name", *QUOTE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"))
    null_part = F.col("value_date").isNull() | F.col("curve_id").isNull() | F.col("tenor").isNull()
    return agg.where(null_part | (F.col("n_values") > 1)).select(
        "file_name", *QUOTE_KEY, F.col("n_lines").cast("bigint"), F.col("n_values").cast("bigint"))


def load_quote_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_quote_lines(distinct_quote_lines(lines))
    return parsed.select("file_name", "line_no", "value_date", "curve_id", "tenor", "value", "bad")


def normalize_quotes(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Staged lines of one file (or of every file) as quote rows: renamed
    columns, parsed ticker, frequency 1 and the file's arrival time."""
    if file_name is not None:
        lines = lines.where(F.col("file_name") == F.lit(file_name))
    rows = lines.select(
        "file_name", "value_date", curve_id("identifier").alias("swap_id"), tenor("identifier").alias("tenor"),
        parsed_quote_columns(lines)[2], F.col("received_at").alias("last_updated")).distinct()
    return rows.select("value_date", "swap_id", "tenor", F.lit(1).alias("settlement_freq"), "value",
                       "last_updated")


def parse_tickers(lines: DataFrame) -> DataFrame:
    ids = lines.select("identifier").distinct()
    return ids.select("identifier", curve_id("identifier").alias("curve_id"), tenor("identifier").alias("tenor"))


def late_quote_lines(lines: DataFrame, days: int = 7) -> DataFrame:
    lag = F.datediff(F.to_date("received_at"), F.col("value_date"))
    late = lines.where(F.col("value_date").isNotNull() & (lag > days))
    return distinct_lines(late.select("file_name", "line_no", "value_date", "identifier",
                                      lag.cast("int").alias("lag_days")))


def arrival_day(col: str = "received_at") -> Column:
    return F.to_date(F.col(col))


def upsert_by_arrival_day(lines: DataFrame, day: Column) -> DataFrame:
    """Keyed table of all files received before ``day`` merged with the
    accepted files received on ``day``."""
    target = keyed_quotes(lines.where(arrival_day() < day))
    batch = keyed_quotes(lines.where(arrival_day() == day))
    return upsert(target, batch, ["value_date", "swap_id", "tenor"])


def quote_revisions(lines: DataFrame) -> DataFrame:
    """Keys whose value changed across accepted files, first and last value."""
    rows = accepted_file_keys(parse_quote_lines(lines))
    order = ["received_at", "file_name", "v_min"]
    agg = rows.groupBy(*QUOTE_KEY).agg(
        F.count_distinct("v_min").alias("n_versions"),
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("last"))
    return agg.where(F.col("n_versions") > 1).select(
        *QUOTE_KEY, F.col("n_versions").cast("bigint"),
        F.col("first.v_min").alias("first_value"), F.col("last.v_min").alias("last_value"))


def quote_daily_counts(lines: DataFrame) -> DataFrame:
    parsed = parse_quote_lines(distinct_quote_lines(lines)).withColumn("day", arrival_day())
    good_key = F.when(~F.col("bad"), F.struct(*QUOTE_KEY))
    return parsed.groupBy("day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("bad"), 1)).alias("n_bad"),
        F.count_distinct(good_key).alias("n_keys"),
    ).select("day", *[F.col(c).cast("bigint") for c in ["n_files", "n_lines", "n_bad", "n_keys"]])


def latest_quote_per_tenor(keyed: DataFrame) -> DataFrame:
    win = last_wins(keyed, ["swap_id", "tenor"], ["value_date"], ["value"])
    return win.select("swap_id", "tenor", "value_date", "value")


def with_liquid_tenors(curves: DataFrame, settings: DataFrame) -> DataFrame:
    """``curves`` with ``liquid``: the tenors of the curve id's settings row, else the default set."""
    s = broadcast_if_small(settings.select("swap_id", "tenors"))
    default = F.array(*[F.lit(t) for t in DEFAULT_TENORS])
    return curves.join(s, "swap_id", "left").withColumn("liquid", F.array_distinct(F.coalesce(F.col("tenors"), default))).drop("tenors")


def liquid_tenors(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per (value_date, swap_id) pair and liquid tenor."""
    return with_liquid_tenors(pairs, settings).select("value_date", "swap_id", F.explode("liquid").alias("tenor"))


def quote_tenor_coverage(keyed: DataFrame, settings: DataFrame) -> DataFrame:
    quoted = keyed.groupBy("value_date", "swap_id").agg(F.collect_list("tenor").alias("quoted"))
    curves = with_liquid_tenors(quoted, settings).where(F.size("liquid") > 0)
    missing = F.filter(F.array_except("liquid", "quoted"), lambda t: t.isNotNull())
    return curves.select("value_date", "swap_id", F.size(F.array_intersect("liquid", "quoted")).alias("n_tenors"),
                         F.array_sort(missing).alias("missing"))
