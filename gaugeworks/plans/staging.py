"""Staging tables, which hold only the latest non-empty batch of a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeworks.functions.times import timestamp_ntz_lit
from gaugeworks.sinks.table import Validator, Table


def stage_latest_batch(
    staging: Table, df: DataFrame, batch_column: str, export: Validator | None = None
) -> None:
    """Overwrite ``staging`` with the latest batch in ``df`` and pass that batch to ``export``.

    The table is unchanged if ``df`` is empty or a newer batch is already staged (e.g. a backfill).
    """
    latest_batch = df.agg(F.max(batch_column)).first()[0]
    if latest_batch is None or latest_batch.isoformat() < staging.snapshot().notes.get(
        "batch", ""
    ):
        staging.create_if_missing()
    else:
        latest_df = df.filter(col(batch_column) == timestamp_ntz_lit(latest_batch))
        staging.replace(latest_df, export, batch=latest_batch.isoformat())
