"""Monthly mean household charges for electricity, heating and water per district."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions.numbers import parse_integer
from gaugeworks.schemas import CHARGES
from gaugeworks.sources.replies import XmlLayout, read_records

LAYOUT = XmlLayout("item", ("elect", "heat", "waterCool", "waterHot"))


def energy_bills(replies: DataFrame) -> DataFrame:
    """Parse one row per item, even if incomplete. Month and district come from the request."""
    return read_records(replies, LAYOUT).select(
        col("search_month").alias("year_month"),
        "district_code",
        *(
            parse_integer(field).alias(name)
            for field, name in zip(LAYOUT.fields, CHARGES)
        ),
    )
