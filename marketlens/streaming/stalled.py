"""Alerts for approved orders that the seller hasn't handed to the carrier by the deadline.

Silence makes no event, so the state of the orders sets a timer at the next deadline.  Once
the stream's clock has passed it, no handover in time can still arrive, and the
alert goes out without another event of that order.  The clock runs ``delay``
behind the latest event seen; events may overtake each other by that much.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.streaming.jobs import _run

#: Events of an order; ``event`` is one of the two below.
EVENTS_SCHEMA = "order_id string, event string, at timestamp_ntz"
APPROVED, HANDED_OVER = "approved", "handed over"

#: Orders are watched in so many groups, as each call for a group costs far more than an order in it.
#: A checkpoint belongs to one number of groups.
GROUPS = 4096

_ALERT = "order_id string, approved long, deadline long"
_STATE = "order_id array<string>, approved array<long>, deadline array<long>, in_time array<boolean>, alerted array<boolean>"
_COLUMNS = ["order_id", "approved", "deadline", "in_time", "alerted"]
#: The approval of orders that have none yet.
_NEVER = 2**63 - 1


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new events of a group of orders, alert for those whose deadline is over, and set the next timer.

    Times are in microseconds.  An order leaves the state once the clock has passed both its
    deadline and its approval, as a repeat of the approval would then be too late
    to count.  Without an approval it stays.
    """
    known = [pd.DataFrame(dict(zip(_COLUMNS, state.get)))] if state.exists else []
    for events in batches:
        if len(events):
            approval = events["event"] == APPROVED
            known.append(pd.DataFrame({
                "order_id": events["order_id"], "approved": events["at_micros"].where(approval, _NEVER), "deadline": events["deadline"],
                "in_time": ~approval & (events["at_micros"] <= events["deadline"]), "alerted": False}))
    if not known:
        return
    orders = (pd.concat(known, ignore_index=True).groupby("order_id", as_index=False, sort=False)
              .agg({"approved": "min", "deadline": "last", "in_time": "max", "alerted": "max"}))
    clock = state.getCurrentWatermarkMs()
    timer = lambda micros: (-(-micros // 1000) - 1).clip(lower=1)  # over when the clock is past it
    approved, due = orders["approved"] != _NEVER, timer(orders["deadline"])
    stalled = approved & ~orders["in_time"] & ~orders["alerted"] & (due < clock)
    if stalled.any():
        yield orders.loc[stalled, ["order_id", "approved", "deadline"]]
    orders["alerted"] |= stalled
    last = timer(orders["approved"])
    stay = ~approved | (due >= clock) | (last >= clock)
    if not stay.any():
        state.remove()
        return
    state.update(tuple(orders.loc[stay, c].tolist() for c in _COLUMNS))
    timers = due.where(due >= clock, last)[stay & approved]
    if len(timers):
        state.setTimeoutTimestamp(int(timers.min()))


def stalled_orders(spark: SparkSession, source: str, items: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None, days_behind: int = 1):
    """Append ``(order_id, approved_at, deadline)`` to ``out_dir``, once per stalled order.

    ``source`` names the arriving event files (:data:`EVENTS_SCHEMA`).  The
    deadline is the earliest shipping limit among the order's lines in ``items``;
    orders without lines have none and raise no alert.
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deadlines = (items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline")).where("deadline is not null")
                 .select("order_id", F.unix_micros(F.col("deadline").cast("timestamp")).alias("deadline")))
    # An event at exactly the clock's time would be dropped; the odd millisecond lets it in.
    events = (reader.parquet(source).where(F.col("event").isin(APPROVED, HANDED_OVER) & F.col("at").isNotNull())
              .withColumn("at", F.col("at").cast("timestamp")).withWatermark("at", f"{days_behind * 86_400_000 + 1} milliseconds")
              .join(deadlines, "order_id").select("order_id", "event", "at", F.unix_micros("at").alias("at_micros"), "deadline"))
    grouped = events.withColumn("group", F.pmod(F.xxhash64("order_id"), F.lit(GROUPS))).groupBy("group")
    alerts = grouped.applyInPandasWithState(_watch, _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    moment = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    rows = alerts.select("order_id", moment("approved").alias("approved_at"), moment("deadline").alias("deadline"))
    return _run(rows.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, available_now)
