"""Incrementally find replies not yet applied to a history table, at a cost proportional to their count."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions.times import timestamp_ntz_lit
from gaugeworks.operators.pruning import build_pruning_filter
from gaugeworks.sinks.history import HistoryTable
from gaugeworks.sources.inputs import Bookmark, Inputs


@dataclass(frozen=True)
class Backlog:
    """Complete batches of replies, and the ``bookmark`` to commit with the load that applies them."""

    replies: DataFrame
    bookmark: Bookmark


def find_backlog(
    inputs: Inputs,
    feed: str,
    history: HistoryTable,
    run_to_batch: Callable[[Column], Column] = lambda run: run,
    own: Callable[[DataFrame], DataFrame] = lambda replies: replies,
) -> Backlog | None:
    """Return the batches that contain unapplied replies, or ``None`` if there are no new files.

    ``own`` filters the log to the replies that belong to ``history``. Files added since the last
    load usually contain only later batches, in which case neither older files nor the ledger are
    read. A late or duplicate reply triggers a lookup of its entire batch, so that the batch's
    archive can be rewritten.
    """
    new_replies, bookmark = inputs.arrivals(
        feed, history.table.snapshot().notes.get("bookmark")
    )
    if new_replies is None:
        return None
    replies = own(new_replies)
    batch = run_to_batch(col("run_utc"))
    last_run = history.last_run()
    if (
        last_run
        and not replies.filter(
            batch <= run_to_batch(timestamp_ntz_lit(last_run))
        ).isEmpty()
    ):
        pending_filter = build_pruning_filter(
            batch, history.unapplied(replies).select(batch)
        )
        replies = own(inputs.log(feed, only=pending_filter))
    return Backlog(replies, bookmark)
