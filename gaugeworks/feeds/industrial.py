"""Industrial water: the plant directory, and each plant's daily and weekly samples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from gaugeworks.functions.numbers import parse_double, parse_integer
from gaugeworks.functions.times import parse_ymd
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import checkpoint
from gaugeworks.schemas import DAILY_MEASURES, WEEKLY_MEASURES
from gaugeworks.sources.replies import (
    JsonLayout,
    decoded_record_count,
    decode,
    read_records,
)

_ITEMS_PATH = "response.body.items.item"

PLANT_LAYOUT = JsonLayout(_ITEMS_PATH, ("fltplt", "fltpltnm"))


@dataclass(frozen=True)
class SampleFeed:
    """A daily or weekly feed whose measures map, in order, to ``item1``, ``item3``, and so on."""

    name: str
    measures: tuple[str, ...]

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from measure name to source field."""
        return {
            name: f"item{2 * index + 1}" for index, name in enumerate(self.measures)
        }

    @property
    def layout(self) -> JsonLayout:
        return JsonLayout(_ITEMS_PATH, (*self.fields.values(), "mesurede"))

    def own(self, responses_df: DataFrame) -> DataFrame:
        """Filter the shared daily and weekly response log to this feed."""
        return responses_df.filter(col("feed") == self.name)


DAILY = SampleFeed("daily", DAILY_MEASURES)
WEEKLY = SampleFeed("weekly", WEEKLY_MEASURES)


def get_latest_plant_lists(responses_df: DataFrame) -> DataFrame:
    """Return the records of each operator's latest complete plant list.

    A list is complete if it is non-empty and its record count equals the reported total.
    Pages are deduplicated by keeping the valid response with the lowest ID.
    """
    fetch_key = ["network_id", "run_utc"]
    page_struct = struct("records", parse_integer("total_count").alias("announced"))
    pages_df = checkpoint(
        decode(responses_df, PLANT_LAYOUT)
        .filter("fault IS NULL")
        .groupBy(*fetch_key, "page_no")
        .agg(min_by(page_struct, "response_id").alias("page"))
        .select(*fetch_key, "page.*")
    )
    latest_fetches_df = (
        pages_df.groupBy(fetch_key)
        .agg(
            F.sum(decoded_record_count(col("records"))).alias("received"),
            F.max("announced").alias("total"),
        )
        .filter("received > 0 AND received = total")
        .groupBy("network_id")
        .agg(F.max("run_utc").alias("run_utc"))
    )
    return read_records(
        balanced_join(pages_df, latest_fetches_df, fetch_key, "left_semi"), PLANT_LAYOUT
    )


def join_addresses(plants_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Inner join plants to the address reference table on exact plant name.

    Duplicate names on either side fan out the join; ``plant_register_mismatches`` reports them.
    """
    lookup_df = addresses_df.selectExpr("plant_name AS fltpltnm", "address", "add_code")
    return balanced_join(
        plants_df, lookup_df.filter("fltpltnm IS NOT NULL"), ["fltpltnm"]
    )


def parse_industrial_samples(
    responses_df: DataFrame, plants_df: DataFrame, feed: SampleFeed
) -> DataFrame:
    """Parse typed samples and join each to every directory row for the requested plant."""
    samples_df = read_records(feed.own(responses_df), feed.layout).select(
        parse_ymd("mesurede").alias("mesurede"),
        *(parse_double(field).alias(name) for name, field in feed.fields.items()),
        "fltplt",
        "run_utc",
        "response_id",
    )
    return balanced_join(
        samples_df, plants_df, ["fltplt"], keys_like=feed.own(responses_df)
    )
