"""Quarantine replies that fail to load."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeworks.feeds import LAYOUTS
from gaugeworks.runtime import materialized, run_concurrently
from gaugeworks.schemas import INPUT_SCHEMAS
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.replies import decode


def failed_replies_spec(feed: str) -> TableSpec:
    """Return the spec of the quarantine table holding the failed replies from a feed's last load."""
    columns = INPUT_SCHEMAS[f"{feed}_responses"]
    return TableSpec(f"quarantine/{feed}_replies", f"{columns}, reason string")


def load_with_quarantine(
    warehouse: Warehouse,
    feed: str,
    replies: DataFrame,
    load: Callable[[DataFrame], object],
) -> None:
    """Decode ``replies`` once, pass them to ``load``, and quarantine failures with their raw body."""
    decoded = decode(replies, LAYOUTS[feed]).withColumn(
        "body", expr("nvl2(fault, body, NULL)")
    )
    with materialized(warehouse.spark, decoded) as materialized_df:
        failed = materialized_df.filter("fault IS NOT NULL").withColumnRenamed(
            "fault", "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(failed_replies_spec(feed)).replace(failed),
            lambda: load(materialized_df),
        )
