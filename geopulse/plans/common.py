"""Where jobs find their tables and how they load them.

A data root is a folder holding ``geo_events.parquet`` (the event log, a dataset with a
``date`` column or ``date=...`` sub-folders), ``geo_cities.parquet`` (the town table as text;
a ``.csv`` path is also accepted by the loaders) and ``mart_requests.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.sources.cities import load_cities
from geopulse.sources.events import dated_messages, read_events
from geopulse.operators.nearest import nearest_city

# Defaults of a mart refresh: the run date and the number of landing days it covers.
DEFAULT_END_DATE = "2022-03-31"
DEFAULT_DEPTH = 31


def table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, root: str, end_date=None, depth=None) -> DataFrame:
    return read_events(spark, table(root, "geo_events"), end_date, depth)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return load_cities(spark, table(root, "geo_cities"))


def located_messages(events_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Dated, positioned messages with a sender, each with its nearest town; ``user_id`` is the
    sender."""
    msgs = dated_messages(events_df).select(
        F.col("message_from").alias("user_id"), "ts", "lat", "lon", "date"
    )
    return nearest_city(msgs, cities_df)
