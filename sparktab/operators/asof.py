"""As-of lookup: for each event, the latest registry entry in effect at the event's time.

Spark has no as-of join. Joining every event to every entry of its key and keeping the
latest would compare all pairs within a key. Instead the entries become disjoint validity
intervals; finite intervals are expanded to the days they cover and joined on (key, day)
with a range condition, and the open last interval of each key is joined on the key alone.
Each event meets at most one interval per join, and a key with most of the events is spread
over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.operators.prefix import join_on_keys, running_aggregates
from sparktab.sources.workspace import materialize

DAY_MICROS = 86_400_000_000


def _day(col: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(DAY_MICROS))


def validity_intervals(entries: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Per key, intervals [valid_from, valid_to) over which the highest ``value_col`` among
    entries created at or before the time is constant; ``valid_to`` is NULL for the last.

    Entries are grouped by (key, time) first. The running maximum and the next registration
    time are range-sliced running aggregates, so a key with most of the entries still
    spreads over many tasks.
    """
    per_time = materialize(entries.groupBy(key, time_col).agg(F.max(value_col).alias("_v"))
                           .withColumn("_t", F.unix_micros(F.col(time_col)).cast("double")))
    upto = running_aggregates(per_time, [key], ["_t"], {value_col: ("max", "_v")},
                              inclusive=True)
    # the next registration time is the largest negated time among the later entries
    later = running_aggregates(per_time.withColumn("_neg_t", -F.col("_t")), [key], ["_neg_t"],
                               {"_next": ("max", "_neg_t")}, inclusive=False)
    nxt = later.select(key, time_col, F.timestamp_micros((-F.col("_next")).cast("long"))
                       .alias("valid_to"))
    return join_on_keys(upto.select(key, time_col, value_col), nxt, [key, time_col], "inner") \
        .select(key, F.col(time_col).alias("valid_from"), "valid_to", value_col)


def asof_lookup(events: DataFrame, event_time: str, entries: DataFrame, key: str,
                time_col: str, value_col: str) -> DataFrame:
    """Add ``value_col``: the highest value among ``entries`` of the event's key created at or
    before ``event_time`` (NULL when none). Every event row is kept exactly once."""
    return interval_lookup(events, event_time, validity_intervals(entries, key, time_col, value_col),
                           key, value_col)


def interval_lookup(events: DataFrame, event_time: str, iv: DataFrame, key: str, value_col: str
                    ) -> DataFrame:
    """Add ``value_col`` of the interval of the event's key that holds ``event_time``, NULL when
    none does. The intervals [valid_from, valid_to) of a key must be disjoint, and at most its last
    one open (NULL ``valid_to``). Every event row is kept exactly once."""
    finite = iv.filter(F.col("valid_to").isNotNull()).withColumn(
        "_day", F.explode(F.sequence(_day("valid_from"), _day("valid_to"))))
    tail = iv.filter(F.col("valid_to").isNull()).select(
        key, F.col("valid_from").alias("_tail_from"), F.col(value_col).alias("_tail_v"))
    ev = events.withColumn("_day", _day(event_time))
    hit = ((F.col(event_time) >= F.col("_f.valid_from")) & (F.col(event_time) < F.col("_f.valid_to")))
    joined = ev.alias("_e").join(
        finite.select(key, "_day", "valid_from", "valid_to",
                      F.col(value_col).alias("_fin_v")).alias("_f"),
        on=[F.col(f"_e.{key}") == F.col(f"_f.{key}"), F.col("_e._day") == F.col("_f._day"), hit],
        how="left").select("_e.*", "_fin_v")
    joined = joined.join(tail, on=key, how="left")
    value = F.when(F.col(event_time) >= F.col("_tail_from"), F.col("_tail_v")) \
        .otherwise(F.col("_fin_v"))
    return joined.withColumn(value_col, value).drop("_day", "_fin_v", "_tail_from", "_tail_v")
