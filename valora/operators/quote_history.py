"""Quotes over time: every version of a quote, the quotes known at a past time,
and moves that are out of line with the rest of their curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.operators.common import last_wins
from valora.operators.quotes import accepted_file_keys, parse_quote_lines

KEY = ["value_date", "swap_id", "tenor"]


def accepted_arrivals(lines: DataFrame) -> DataFrame:
    """What each accepted file says about each key: one row per file and key."""
    return accepted_file_keys(parse_quote_lines(lines)).select(
        "value_date", F.col("curve_id").alias("swap_id"), "tenor", F.col("v_min").alias("value"), "file_name", "received_at")


def quote_versions(arrivals: DataFrame) -> DataFrame:
    """The values that each key has had, in order of arrival, and when each was valid.

    A file that repeats the current value starts no version; a value that returns
    after another one does.  ``valid_to`` is NULL for the current version."""
    by_key = Window.partitionBy(*KEY)
    before = F.lag("value").over(by_key.orderBy("received_at", "file_name"))
    changes = arrivals.withColumn("before", before).where(F.col("before").isNull() | (F.col("value") != F.col("before")))
    in_order = by_key.orderBy("received_at", "file_name")
    return changes.select(*KEY, F.row_number().over(in_order).alias("version"), "value", "file_name",
                          F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


def quotes_known_at(arrivals: DataFrame, time: dt.datetime) -> DataFrame:
    """The keyed quotes as they stood at ``time``: each key's last value received by then."""
    known = arrivals.where(F.col("received_at") <= F.lit(time).cast("timestamp_ntz"))
    return last_wins(known, KEY, ["received_at", "file_name"], ["value"]).select(*KEY, "value")


def exact_median(rows: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """The median of a decimal column per ``by``; of an even number of values, the mean of the middle two.

    Equal values are counted before they are ordered, so that they cross the network once a task."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    ranked = counts.select(*by, value, F.sum("_n").over(group).alias("_total"), F.sum("_n").over(group.orderBy(value)).alias("_last"))

    def ranked_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_last") >= rank, F.col(value)))
    lower, upper = ranked_at(F.ceil(F.col("_total") / 2)), ranked_at(F.floor(F.col("_total") / 2) + 1)
    return ranked.groupBy(*by).agg(((lower + upper) * F.lit(0.5).cast("decimal(2,1)")).alias(name))


def unusual_moves(keyed: DataFrame, times: float = 5) -> DataFrame:
    """Quotes whose move, less the median move of their curve that day, is over ``times``
    the curve id's usual distance from that median.

    A move is the change in basis points since the last earlier date on which the
    curve id was quoted; a tenor not quoted then has none.  All sums are exact."""
    days = keyed.select("swap_id", "value_date").distinct()
    previous_day = F.lag("value_date").over(Window.partitionBy("swap_id").orderBy("value_date"))  # one row a day
    own = Window.partitionBy("swap_id", "tenor").orderBy("value_date")
    quotes = keyed.select(*KEY, "value", F.lag("value_date").over(own).alias("own_day"), F.lag("value").over(own).alias("previous"))
    moves = quotes.join(days.withColumn("last_day", previous_day), ["swap_id", "value_date"]).where("own_day = last_day").select(
        *KEY, "value", "previous", ((F.col("value") - F.col("previous")) * 10_000).cast("decimal(26,8)").alias("move")).checkpoint(eager=True)
    usual = exact_median(moves, ["swap_id", "value_date"], "move", "median")
    excess = moves.join(usual, ["swap_id", "value_date"]).withColumn("excess", (F.col("move") - F.col("median")).cast("decimal(28,9)"))
    spread = exact_median(excess.withColumn("distance", F.abs("excess")), ["swap_id"], "distance", "spread")
    limit = F.col("spread") * F.lit(str(times)).cast("decimal(8,3)")
    return excess.join(spread, "swap_id").where(F.abs("excess") > limit).select(
        *KEY, "value", "previous", F.col("excess").cast("decimal(38,9)").alias("excess_bps"),
        F.col("spread").cast("decimal(38,10)").alias("spread_bps"))
