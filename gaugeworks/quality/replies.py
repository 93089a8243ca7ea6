"""Data quality checks on API replies: failed requests, missing pages and schema drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    when,
    zeroifnull,
)

from gaugeworks.feeds import LAYOUTS
from gaugeworks.functions.numbers import parse_integer
from gaugeworks.functions.places import first_word
from gaugeworks.functions.times import date_of
from gaugeworks.operators.joins import balanced_join, join_on
from gaugeworks.operators.shapes import move_columns_first, union_with_label
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.runtime import checkpoint
from gaugeworks.schemas import RESPONSE_SCHEMA, RESPONSE_COLUMNS
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.sources.replies import (
    JsonLayout,
    Layout,
    decoded_record_count,
    decode,
    is_valid_reply,
    narrow_layout,
    read_records,
    explode_record_fields,
    rejection_reason,
)

ReplyLogs = Mapping[str, DataFrame]

REJECTED_REPLIES = TableSpec(
    "quarantine/rejected_replies",
    f"feed string, response_id bigint, run_utc timestamp_ntz, {RESPONSE_SCHEMA}, reason string",
)


def quarantine_rejected_replies(logs: ReplyLogs, warehouse: Warehouse) -> DataFrame:
    """Store and return the replies that yield no records, with body, error text and ``reason``."""

    def find_rejected(feed: str) -> DataFrame:
        reasons = array_compact(array(rejection_reason(LAYOUTS[feed])))
        reply_columns = "response_id", "run_utc", *RESPONSE_COLUMNS
        return logs[feed].select(*reply_columns, explode(reasons).alias("reason"))

    return warehouse.publish(
        REJECTED_REPLIES, union_with_label({f: find_rejected(f) for f in logs}, "feed")
    )


def filter_usable_replies(log: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Return the replies in ``log`` that :func:`quarantine_rejected_replies` did not reject.

    No reply is parsed or copied.
    """
    rejected_df = warehouse.table(REJECTED_REPLIES).read().filter(col("feed") == feed)
    return balanced_join(
        log, rejected_df.select("response_id"), ["response_id"], "left_anti"
    )


def find_unmatched_provinces(logs: ReplyLogs, provinces: ProvinceLookup) -> DataFrame:
    """Return each feed's unmatched province spellings with their record counts and run ranges."""
    lookups = {
        "air": ("sidoName", col, provinces.from_air_name),
        "water": ("fcltyAddr", first_word, provinces.official_name),
        "electricity": ("metro", col, provinces.official_name),
        "solar": ("regionNm", col, provinces.from_solar_name),
    }

    def find_unmatched(feed: str) -> DataFrame:
        field, extract_name, lookup = lookups[feed]
        records = read_records(logs[feed], narrow_layout(LAYOUTS[feed], field))
        unmatched_df = records.filter(lookup(extract_name(field)).isNull())
        return unmatched_df.select(
            nullif(extract_name(field), lit("")).alias("spelling"), "run_utc"
        )

    return (
        union_with_label({feed: find_unmatched(feed) for feed in logs}, "feed")
        .groupBy("feed", "spelling")
        .agg(count("*").alias("records"), *_run_range_aggs())
    )


def find_incomplete_fetches(
    replies: DataFrame, layout: JsonLayout, request_key: list[str]
) -> DataFrame:
    """Return the requests whose reported total is missing or differs from the records received.

    Duplicate pages are deduplicated by keeping the valid reply with the lowest ``response_id``.
    """
    parsed_df = decode(replies, narrow_layout(layout)).withColumns(
        {
            "good_id": expr("if(fault IS NULL, response_id, NULL)"),
            "records": decoded_record_count(col("records")),
            "announced": parse_integer("total_count"),
        }
    )
    pages = parsed_df.groupBy(*request_key, "page_no").agg(
        *(min_by(name, "good_id").alias(name) for name in ("records", "announced"))
    )
    return (
        pages.groupBy(request_key)
        .agg(
            count("records").alias("pages_received"),
            zeroifnull(F.sum("records")).alias("records_received"),
            F.max("announced").alias("records_announced"),
        )
        .filter("records_announced IS DISTINCT FROM records_received")
    )


def compute_daily_reliability(replies: DataFrame, layout: Layout) -> DataFrame:
    """Count requested pages, attempts and page outcomes per UTC date."""
    page_key = [
        c
        for c in replies.columns
        if c not in ("response_id", "attempt_no", *RESPONSE_COLUMNS)
    ]
    return (
        replies.withColumn(
            "good_attempt", when(is_valid_reply(layout), col("attempt_no"))
        )
        .groupBy(page_key)
        .agg(
            count_distinct("attempt_no").alias("made"),
            F.min("good_attempt").alias("needed"),
        )
        .groupBy(date_of("run_utc").alias("run_date"))
        .agg(
            count("*").alias("pages"),
            F.sum("made").alias("attempts"),
            expr("count_if(needed = 1) AS good_at_once"),
            expr("count_if(needed > 1) AS good_after_retry"),
            expr("count_if(needed IS NULL) AS lost"),
        )
    )


def profile_fields(logs: ReplyLogs) -> DataFrame:
    """Count, per JSON feed and field, the records where it is text, null, another type or absent."""
    # Every record explodes to exactly one row with position 0, or null if it has no fields.
    # Counting those rows gives each feed's record total in the same pass.
    field_stats = checkpoint(
        union_with_label(
            {
                feed: explode_record_fields(log, LAYOUTS[feed])
                for feed, log in logs.items()
            },
            "feed",
        )
        .groupBy("feed", "field")
        .agg(
            *(
                expr(f"count_if(kind = '{k}') AS as_{k}")
                for k in ("text", "null", "other")
            ),
            expr("count_if(position IS NULL OR position = 0) AS openings"),
            *_run_range_aggs(),
        )
    )
    totals = broadcast(
        field_stats.groupBy("feed").agg(F.sum("openings").alias("records"))
    )
    return join_on(
        field_stats.filter("field IS NOT NULL"), totals, ["feed"]
    ).selectExpr(
        "feed",
        "field",
        "as_text",
        "as_null",
        "as_other",
        "records - as_text - as_null - as_other AS absent",
        "first_run_utc",
        "last_run_utc",
    )


def _run_range_aggs() -> list[Column]:
    return [
        F.min("run_utc").alias("first_run_utc"),
        F.max("run_utc").alias("last_run_utc"),
    ]


def rejected_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and list every failed or empty reply, so that consumers can filter them out."""
    inputs = Inputs(spark, data_dir)
    logs = {feed: inputs.log(feed) for feed in LAYOUTS}
    rejected_df = quarantine_rejected_replies(logs, Warehouse(spark, output_dir))
    return rejected_df.select("feed", "response_id", "run_utc", "http_status", "reason")


def unmatched_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the province spellings with no lookup match and the number of records affected."""
    inputs = Inputs(spark, data_dir)
    logs = {feed: inputs.log(feed) for feed in ("air", "water", "electricity", "solar")}
    return find_unmatched_provinces(logs, inputs.provinces)


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the air, water and solar fetches with missing pages, based on their reported totals."""
    inputs = Inputs(spark, data_dir)
    poll_key = ["run_utc", "network_id"]
    request_keys = {
        "air": poll_key,
        "water": poll_key,
        "solar": [*poll_key, "trade_ymd"],
    }
    incomplete_by_feed = {
        feed: find_incomplete_fetches(inputs.log(feed), LAYOUTS[feed], request_key)
        for feed, request_key in request_keys.items()
    }
    return move_columns_first(
        union_with_label(incomplete_by_feed, "feed"), "feed", *request_keys["solar"]
    )


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed and day, the pages that succeeded on the first try, on a retry or never."""
    inputs = Inputs(spark, data_dir)
    daily_stats = {
        feed: compute_daily_reliability(inputs.log(feed), layout)
        for feed, layout in LAYOUTS.items()
    }
    return union_with_label(daily_stats, "feed")


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields the JSON feeds send, to detect schema drift before it affects a load."""
    inputs = Inputs(spark, data_dir)
    json_feeds = [
        feed for feed, layout in LAYOUTS.items() if isinstance(layout, JsonLayout)
    ]
    return profile_fields({feed: inputs.log(feed) for feed in json_feeds})
