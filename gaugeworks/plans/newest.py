"""Find the latest run or poll that contains records in a reply log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeworks.feeds import LAYOUTS
from gaugeworks.functions.times import batch_hour, timestamp_ntz_lit
from gaugeworks.operators.pruning import file_modification_time
from gaugeworks.sources.inputs import Inputs
from gaugeworks.sources.replies import narrow_layout, read_records

_PROBE_REPLY_COUNT = 50


class Run(NamedTuple):
    """Replies sharing a ``run_utc``. If no run qualifies, ``time`` is None and ``replies`` is empty."""

    time: datetime | None
    replies: DataFrame
    n_replies: int


def find_latest_run(inputs: Inputs, feed: str, before: datetime = datetime.max) -> Run:
    """Return the latest run that contains a record, without decoding the entire log.

    Probing a few replies from the last run is usually enough. Otherwise, the search scans that
    entire run and then moves backwards through exponentially larger groups of runs.
    """
    run_col = col("run_utc")
    layout = narrow_layout(LAYOUTS[feed])

    def find_latest_run_time(replies: DataFrame) -> datetime | None:
        return read_records(replies, layout).agg(F.max(run_col)).first()[0]

    log = inputs.log(feed)
    mtime = file_modification_time()
    group_size = 1
    run_stats = log.groupBy(run_col).agg(
        count("*").alias("n"),
        F.min(mtime).alias("oldest"),
        F.max(mtime).alias("newest"),
    )
    while True:
        latest_runs = (
            run_stats.filter(run_col < timestamp_ntz_lit(before))
            .orderBy(run_col.desc())
            .limit(group_size)
        )
        group_stats = latest_runs.agg(
            F.min(run_col), F.sum("n"), F.min("oldest"), F.max("newest")
        )
        start, n_replies, *mtime_range = group_stats.first()
        if start is None:
            return Run(None, log.limit(0), 0)
        candidates = log.filter(
            mtime.between(*mtime_range)
            & (run_col >= timestamp_ntz_lit(start))
            & (run_col < timestamp_ntz_lit(before))
        )
        if group_size == 1 and find_latest_run_time(
            candidates.limit(_PROBE_REPLY_COUNT)
        ):
            return Run(start, candidates, n_replies)
        if run_time := find_latest_run_time(candidates):
            replies = read_run_replies(inputs, feed, run_time)
            return Run(run_time, replies, replies.count())
        before, group_size = start, group_size * 4


def read_run_replies(inputs: Inputs, feed: str, run_time: datetime | None) -> DataFrame:
    """Read the replies of one run, or return an empty DataFrame if ``run_time`` is None."""
    return inputs.log(
        feed,
        only=col("run_utc") == timestamp_ntz_lit(run_time) if run_time else lit(False),
    )


def read_latest_poll_replies(inputs: Inputs, feed: str) -> DataFrame:
    """Read the replies of the latest batch hour that contains a record. It may span several runs."""
    run_time = find_latest_run(inputs, feed).time
    return inputs.log(
        feed,
        only=(
            batch_hour() == batch_hour(timestamp_ntz_lit(run_time))
            if run_time
            else lit(False)
        ),
    )
